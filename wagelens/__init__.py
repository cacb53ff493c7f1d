"""Salary analytics for job postings on Apache Spark: profile, prepare, analyse and model."""

__version__ = "0.1.0"
