"""Helpers for reading and sampling the corpus tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, isnotnull, pmod, xxhash64

from wagelens.operators.checkpoints import checkpoint
from wagelens.operators.joins import lookup
from wagelens.sources.tables import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``labels`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def in_fold(fold: int, num_folds: int, key_col: str = "doc_id") -> Column:
    """Check if the CRC-32 of the key as a string, modulo ``num_folds``, equals ``fold``.

    Null keys evaluate to false.
    """
    return (crc32(col(key_col).cast("string")) % num_folds).eqNullSafe(fold)


def sample_labelled_texts(
    docs_df: DataFrame, labels_df: DataFrame, label_col: str, per_label: int = 20_000
) -> DataFrame:
    """Return ``text`` and ``label_col`` for about ``per_label`` documents per label.

    Labels with fewer documents are included in full. Ids are sampled before any text is read.
    If a document has multiple labels, the maximum is used.
    """
    matched_df = labels_df.join(docs_df.select("doc_id"), "doc_id", "left_semi").filter(
        isnotnull(label_col)
    )
    deduped_df = checkpoint(
        matched_df.groupBy("doc_id").agg(F.max(label_col).alias(label_col))
    )
    with_counts_df = lookup(
        deduped_df, deduped_df.groupBy(label_col).count(), [label_col]
    )
    sampled_df = with_counts_df.filter(
        pmod(xxhash64("doc_id"), "count") < per_label
    ).drop("count")
    joined_df = lookup(docs_df.select("doc_id", "text"), sampled_df, ["doc_id"])
    return joined_df.filter(isnotnull(label_col)).select("text", label_col)
