"""Readers and writers: Parquet tables, CSV files and lines, reports and versioned tables."""
