"""Training, explaining and applying salary models."""
