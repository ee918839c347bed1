"""Structured Streaming jobs for scoring, evaluating and ensembling predictions."""
