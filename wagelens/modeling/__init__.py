"""Feature vectors, regression models and evaluation metrics."""
