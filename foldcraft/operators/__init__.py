"""DataFrame operators for ordering, fold assignment, profiling, cleaning, encoding, feature scoring, metrics and voting."""
