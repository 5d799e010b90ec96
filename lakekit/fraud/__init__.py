"""Fraud model: features, gradient boosting, hyperparameter search, evaluation and run tracking."""
