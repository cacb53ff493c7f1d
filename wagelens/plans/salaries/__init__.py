"""Salary analyses of the prepared jobs."""
