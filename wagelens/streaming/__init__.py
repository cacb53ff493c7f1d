"""Structured Streaming jobs that keep tables and reports up to date as files arrive.

Captures may arrive weeks late or be duplicated, with no bound on either, so no job uses a
watermark, which would drop them. State is kept in RocksDB or in the output table itself.
"""
