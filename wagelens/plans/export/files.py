"""CSV export writers for end users and downstream tools."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, format_string

from wagelens import schemas
from wagelens.sources.csv_files import write_csv, write_single_csv

STATE_MEANS_SCHEMA = "state string, avg_salary double"


def write_prepared(prepared: DataFrame, output: str) -> str:
    """Export the full prepared table to ``output/prepared_csv`` and return that path."""
    return write_csv(prepared, output, "prepared_csv")


def write_snapshot(
    prepared: DataFrame, output: str, key: str = "row_id", n: int = 20
) -> str:
    """Write the first ``n`` rows by ``key`` to a single file in ``output/snapshot_csv``.

    Returns the path of that directory.
    """
    snapshot_df = prepared.orderBy(key).limit(n)
    columns = schemas.PREPARED_COLUMNS.names
    return write_single_csv(
        snapshot_df, output, "snapshot_csv", [key], columns, headed=True
    )


def write_state_means(state_means_df: DataFrame, output: str, ranked: bool) -> str:
    """Write ``state,avg_salary`` rows to a single file and return its directory.

    Salaries are formatted to two decimal places. Rows are sorted by descending mean salary if
    ``ranked`` is true, and by state name otherwise.
    """
    name = "states_ranked_by_salary" if ranked else "salary_by_state"
    order_by = [desc("avg_salary"), "state"] if ranked else ["state"]
    columns = ["state", format_string("%.2f", F.round("avg_salary", 2))]
    return write_single_csv(state_means_df, output, name, order_by, columns)
