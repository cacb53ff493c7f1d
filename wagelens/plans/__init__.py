"""Jobs and reports, organized into one package per subject area.

Each package's modules operate on DataFrames, and its ``queries`` module binds them to the tables
in a data directory. A ``.sql`` file named after a query is an independent reference implementation
in DuckDB SQL.
"""
