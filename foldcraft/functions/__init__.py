"""Scalar expression helpers. They return Spark SQL strings, which keeps wide projections cheap to build."""
