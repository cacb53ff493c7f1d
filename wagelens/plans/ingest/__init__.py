"""Ingestion of CSV text into typed tables."""
