"""Transformation of raw postings into the prepared table, with quality checks and variants."""
