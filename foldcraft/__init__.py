"""Tabular modelling on Spark: ingestion, cross-validation folds, feature engineering, model tuning and scoring."""

__version__ = "0.1.0"
