"""Tests for reading CSV records across file splits against a sequential parser. Data is synthetic."""

import random
import re

import pytest
from pyspark.sql.types import StructType

from tests.support import configured
from wagelens.sources.csv_records import read_records

FIELD = r'(?:"(?:[^"]|"")*"|[^",\n]*)'
VALID_RECORD_PATTERN = re.compile(rf'(?:\d+|"\d+"),{FIELD},{FIELD}')
SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "150",
    "spark.sql.files.openCostInBytes": "0",
}


@pytest.fixture(scope="module")
def schema(spark):
    return StructType.fromDDL("id bigint, first string, second string")


def parse_sequentially(lines):
    records, start = [], 0
    while start < len(lines):
        ends = range(start + 1, len(lines) + 1)
        end = next(
            (
                end
                for end in ends
                if VALID_RECORD_PATTERN.fullmatch("\n".join(lines[start:end]))
            ),
            start + 1,
        )
        records.append("\n".join(lines[start:end]))
        start = end
    return records


def texts(records, file_name):
    return [
        row.csv_text for row in sorted(records) if row.file_name.endswith(file_name)
    ]


def test_recovers_valid_records_across_splits_despite_malformed_lines(
    spark, schema, tmp_path
):
    # Includes ambiguous lines that could either end one record or start another.
    sample_lines = [
        "1,a,b",
        '2,"cut',
        'rest",x',
        '3,",x',
        '",",',
        "",
        '""hi""',
        'a","b',
        'end"',
        '4,a,"',
    ]
    rng = random.Random(1)
    files = {f"{size}.csv": rng.choices(sample_lines, k=size) for size in (1, 30, 500)}
    files["long.csv"] = [
        '5,"open',
        *["middle"] * 100,
        'close",z',
        '6,"cut',
        *["7,a,b"] * 100,
    ]
    for name, lines in files.items():
        (tmp_path / name).write_text("".join(f"{line}\n" for line in lines))
    with configured(spark, SMALL_SPLITS_CONF):
        records = read_records(spark, tmp_path, schema).collect()
    for name, lines in files.items():
        assert texts(records, name) == parse_sequentially(lines)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_preserves_raw_text_of_multiline_records(spark, schema, tmp_path, line_end):
    long_field = '"' + 'say ""a, b""\r\n' * 20_000 + '"'
    records = [
        "id,a,b",
        '1,"two\nlines",',
        " 2 ,back\\",
        "alone",
        f"3,{long_field},é",
        "#4,,",
    ]
    id_overflow_lines = ['99999999999999999999,"no', 'record",']
    content = "".join(record + line_end for record in records + id_overflow_lines)
    (tmp_path / "raw.csv").write_bytes(content.encode())
    actual = read_records(spark, tmp_path, schema).collect()
    assert texts(actual, "raw.csv") == records + id_overflow_lines
