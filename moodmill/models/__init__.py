"""Classifier families and hyperparameter tuning. Each fitted model is represented as a table."""
