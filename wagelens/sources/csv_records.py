"""Record boundary detection for CSV files with multiline fields and possibly truncated records.

Spark's multiline reader uses one task per file and merges a record truncated inside a quoted field
with the next record. This module scans lines in file order and joins them only if they form a
valid record. Any other line is emitted as its own record.

Only a line with an odd number of quotes can start or end a multiline record. A first pass uses
this to find a safe record boundary near the start of each input split. The chunks between these
boundaries are then parsed independently, so files of any size can be read in parallel.
"""

import math
import re
import sys
from collections.abc import Iterable, Iterator
from decimal import Decimal
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    octet_length,
    replace,
    shiftright,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wagelens import schemas
from wagelens.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN
from wagelens.operators.joins import lookup
from wagelens.sources.csv_files import read_lines

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|[^",\n]*+)'
_MULTILINE_START = rf'^(?:{_FIELD},)*+"{_QUOTED_TEXT}\z'
_MULTILINE_END = rf'^{_QUOTED_TEXT}"(?:,{_FIELD})*+\z'

_INTEGER_LIMITS = {"int": 2**31, "bigint": 2**63}

# The upper bits of a line ID hold the ID of its input partition.
_SPLIT_SHIFT = 33
_RECORDS_PER_BATCH = 2_000


def read_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files as ``(record_id, file_name, csv_text)``, with IDs increasing in file order.

    A record is valid if it has the fields of ``schema``, its numeric values fit their types, and
    its first field is non-empty. Every input line appears in exactly one output row.
    """
    lines_df = read_lines(spark, path, line_end="\n")
    num_partitions = max(
        lines_df.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism
    )
    lines_df = lines_df.withColumn("split", shiftright("line_id", _SPLIT_SHIFT))
    chunk_id = when(col("line_id") >= col("start"), col("start")).otherwise(
        col("earlier")
    )
    chunked_df = lookup(
        lines_df, _find_split_boundaries(lines_df), ["file_name", "split"]
    ).select(chunk_id.alias("stretch"), "file_name", "line_end", "line_id", "line")
    sorted_df = chunked_df.repartition(num_partitions, "stretch").sortWithinPartitions(
        "stretch", "line_id"
    )
    return sorted_df.mapInArrow(_RecordReader(schema).read, schemas.POSTING_RECORDS)


def _find_split_boundaries(lines_df: DataFrame) -> DataFrame:
    """Return the safe starting line ID, if any, and the preceding one for each file and split."""
    line, line_id = col("line"), col("line_id")
    has_odd_quotes = (
        octet_length(line) - octet_length(replace(line, lit('"')))
    ) % 2 == 1
    predicates = {
        "any": lit(True),
        "with_return": line.endswith("\r"),
        "odd": has_odd_quotes,
        "opening": has_odd_quotes & line.rlike(_MULTILINE_START),
        "closing": has_odd_quotes & line.rlike(_MULTILINE_END),
        "not_opening": has_odd_quotes & ~line.rlike(_MULTILINE_START),
    }
    splits_df = lines_df.groupBy("file_name", "split").agg(
        *[
            F.min(when(predicate, line_id)).alias(f"first_{kind}")
            for kind, predicate in predicates.items()
        ],
        *[
            F.max(when(predicates[kind], line_id)).alias(f"last_{kind}")
            for kind in ("odd", "opening")
        ],
    )

    file_window = Window.partitionBy("file_name")
    preceding_window = file_window.orderBy("split").rowsBetween(
        Window.unboundedPreceding, -1
    )
    remaining_window = file_window.orderBy(desc("split"))
    has_open_quote = F.max("last_opening").over(preceding_window) == F.max(
        "last_odd"
    ).over(preceding_window)
    may_close_quote = F.min("first_closing").over(remaining_window) == F.min(
        "first_odd"
    ).over(remaining_window)
    start = when(has_open_quote & may_close_quote, col("first_not_opening") + 1)
    uses_crlf = F.min("first_with_return").over(file_window) == F.min("first_any").over(
        file_window
    )
    return splits_df.withColumn("start", start.otherwise(col("first_any"))).select(
        "file_name",
        "split",
        "start",
        F.max("start").over(preceding_window).alias("earlier"),
        when(uses_crlf, "\r").otherwise("").alias("line_end"),
    )


class _RecordReader:
    """Assembles CSV records by scanning each chunk of lines in order."""

    def __init__(self, schema: StructType) -> None:
        self._types = [field.dataType.simpleString() for field in schema]
        self._record = re.compile(",".join([f"({_FIELD})"] * len(schema)))
        self._result = to_arrow_schema(schemas.POSTING_RECORDS)

    def read(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield record batches from the sorted chunks prepared by ``read_records``."""
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        records = (
            (line_id, file_name, text.removesuffix(line_end))
            for (_, file_name, line_end), chunk in groupby(rows, itemgetter(0, 1, 2))
            for line_id, text in self._join_lines(
                map(itemgetter(3, 4), chunk), line_end
            )
        )
        while batch_records := list(islice(records, _RECORDS_PER_BATCH)):
            yield pa.record_batch(
                list(zip(*batch_records, strict=True)), schema=self._result
            )

    def _join_lines(
        self, lines: Iterable[tuple[int, str]], line_end: str
    ) -> Iterator[tuple[int, str]]:
        buffer: list[tuple[int, str]] = []
        for line_id, line in lines:
            has_odd_quotes = line.count('"') % 2
            if has_odd_quotes and buffer:
                text = "\n".join([*map(itemgetter(1), buffer), line])
                if self._is_sound(text.removesuffix(line_end)):
                    yield buffer[0][0], text
                    buffer = []
                else:
                    yield from buffer
                    buffer = [(line_id, line)]
            elif has_odd_quotes or buffer:
                buffer.append((line_id, line))
            else:
                yield line_id, line
        yield from buffer

    def _is_sound(self, text: str) -> bool:
        match = self._record.fullmatch(text)
        return bool(match and match[1].strip('"')) and all(
            map(_is_valid_for_type, match.groups(), self._types)
        )


def _is_valid_for_type(field: str, type_name: str) -> bool:
    value = field.removeprefix('"').removesuffix('"')
    if type_name == "string" or not value:
        return True
    if type_name == "double":
        return bool(re.fullmatch(DECIMAL_PATTERN, value)) and math.isfinite(
            float(value)
        )
    limit = _INTEGER_LIMITS[type_name]
    return (
        bool(re.fullmatch(INTEGER_PATTERN, value)) and -limit <= Decimal(value) < limit
    )
