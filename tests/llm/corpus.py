"""Helpers for building small test corpora. All text is synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import to_sorted_tuples
from wagelens.functions.columns import quoted
from wagelens.sources.tables import create_small_dataframe

SYLLABLES = ("ka", "lo", "mi", "ren", "tu", "sha", "vel", "or", "ni", "bé")

# Names that collide with the operators' own columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "position",
        "rank",
        "count",
        "key",
        "route",
        "member",
        "number",
        "label",
        "tail",
    ),
    *(
        "_result",
        "_slice",
        "Score",
        "ids",
        "shard",
        "length",
        "tree",
        "fingerprint",
        "a.b",
    ),
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "One",
    "two Words",
    "It's  they're\n\n\nwe'll...   done!!  ",
    "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|>.",
    "Ünï\u00a0 çode\u2003 \u0085 e\u0301 \u0301x İΣ 漢字かな \U0001f642\U0001f642 \x00\x1f end",
    "12345 ... 67,890",
    "x" * 3000,
]


def generate_text(
    seed: int, word_count: int, syllables: tuple[str, ...] = SYLLABLES
) -> str:
    """Generate random pseudo-words separated by spaces, punctuation and line breaks."""
    rng = random.Random(seed)
    separators = rng.choices([" ", ", ", ". ", ".\n"], [80, 6, 10, 4], k=word_count)
    return "".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) + sep for sep in separators
    )


def make_edge_case_rows() -> list[tuple]:
    """Build ``(doc_id, text)`` rows with long or duplicate text and null, duplicate or extreme ids."""
    duplicate_text = generate_text(1, 300)
    return [
        *enumerate(
            [*EDGE_CASE_TEXTS, generate_text(0, 30_000), duplicate_text, duplicate_text]
        ),
        *[(20, duplicate_text)] * 3,
        (20, generate_text(2, 40)),
        (None, generate_text(3, 40)),
        (None, None),
        (-(2**63), generate_text(4, 40)),
        (2**63 - 1, generate_text(5, 40)),
    ]


def make_documents_df(spark: SparkSession, texts: list) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential ids starting at 0."""
    return create_small_dataframe(
        spark, list(enumerate(texts)), "doc_id long, text string"
    )


def write_corpus(data_dir: Path, rows: list[tuple], labels: list[tuple]) -> str:
    """Write documents, toxicity labels and per-document embeddings, and return the directory."""
    ids = pa.array([row[0] for row in rows], pa.int64())
    columns = {
        "doc_id": ids,
        "text": pa.array([row[1] for row in rows], pa.string()),
        "lang": pa.array(
            [("aa", None)[i % 5 == 4] for i in range(len(rows))], pa.string()
        ),
        **{
            name: pa.array([name] * len(rows), pa.string())
            for name in CONFLICTING_COLUMN_NAMES
        },
    }
    vectors = [None if row[1] is None else [len(row[1]), 0.0] for row in rows]
    tables = {
        "documents": columns,
        "embeddings": {
            "vec_id": ids,
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
        },
        "labels": {
            "doc_id": pa.array([row[0] for row in labels], pa.int64()),
            "toxic": pa.array([row[1] for row in labels], pa.int32()),
        },
    }
    for name, table in tables.items():
        pq.write_table(pa.table(table), data_dir / f"{name}.parquet")
    return str(data_dir)


def assert_only_adds_columns(result: DataFrame, source: DataFrame, *added: str) -> None:
    """Assert that ``result`` equals ``source`` except for the new or replaced ``added`` columns."""
    preserved = [name for name in source.columns if name.lower() not in added]
    assert sorted(result.columns) == sorted([*preserved, *added])
    assert to_sorted_tuples(result.select(*map(quoted, preserved))) == to_sorted_tuples(
        source.select(*map(quoted, preserved))
    )
