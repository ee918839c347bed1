"""Learners, the learner registry, hyperparameter tuning and feature selection."""
