"""Markdown reports made of titled tables."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession

from wagelens.operators.checkpoints import checkpoint, releasing_checkpoints
from wagelens.operators.concurrency import run_concurrently
from wagelens.sources.csv_files import write_csv
from wagelens.sources.storage import join_path, write_text

MAX_PREVIEW_ROWS = 200


class Listing(NamedTuple):
    """A report section with an unbounded row count.

    All rows are exported as CSV next to the report, which shows the first ``MAX_PREVIEW_ROWS``.
    """

    rows: DataFrame


# Key-value pairs, collected rows, a DataFrame of bounded size, a Listing, or a callable that
# returns one of the last two and may trigger Spark jobs.
Section = (
    Mapping[str, object]
    | list[Row]
    | DataFrame
    | Listing
    | Callable[[], DataFrame | Listing]
)

_ESCAPES = str.maketrans(
    {"\\": "\\\\", "|": "\\|", "\n": "\\n", "\r": "\\r", "\t": "\\t"}
)


def write_report(
    spark: SparkSession,
    folder: str,
    name: str,
    title: str,
    sections: Mapping[str, Section],
) -> str:
    """Write ``folder/name.md``, overwriting any existing report; return its path.

    Sections are computed concurrently and appear in the order given.
    """
    tasks = [
        partial(_render_section, section, folder, f"{name}_section_{number}")
        for number, section in enumerate(sections.values(), start=1)
    ]
    with releasing_checkpoints(spark):
        bodies = run_concurrently(spark, *tasks)
    rendered_sections = [
        f"## {heading}\n\n{body}"
        for heading, body in zip(sections, bodies, strict=True)
    ]
    path = join_path(folder, f"{name}.md")
    write_text(spark, path, "\n\n".join([f"# {title}", *rendered_sections]) + "\n")
    return path


def _render_section(section: Section, folder: str, attachment: str) -> str:
    if isinstance(section, Mapping):
        return _render_table(("item", "value"), section.items())
    if isinstance(section, list):
        return _render_table(list(section[0].asDict()), section)
    if isinstance(section, DataFrame):
        return _render_table(section.columns, section.collect())
    if not isinstance(section, Listing):
        return _render_section(section(), folder, attachment)
    df = checkpoint(section.rows)
    write_csv(df, folder, attachment)
    preview = _render_table(df.columns, df.take(MAX_PREVIEW_ROWS))
    return f"{preview}\n\nUp to {MAX_PREVIEW_ROWS} rows are shown; [{attachment}]({attachment}/) has all."


def _render_table(columns: Sequence[str], rows: Iterable[Sequence[object]]) -> str:
    lines = [columns, ["---"] * len(columns), *rows]
    return "\n".join(
        "| " + " | ".join(map(_format_cell, line)) + " |" for line in lines
    )


def _format_cell(value: object) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, float):
        return f"{value:.4f}".rstrip("0").rstrip(".")
    return str(value).translate(_ESCAPES)
