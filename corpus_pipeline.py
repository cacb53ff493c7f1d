"""Pipeline that turns raw documents into packed training sequences using ``wagelens.llm``.

Each stage reads the full output of the previous stage. The three filter stages only drop rows and
preserve all input columns. Every stage returns an empty table for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from wagelens.llm.language_id import LanguageIdentifier
from wagelens.llm.packing import pack
from wagelens.llm.simhash import drop_near_duplicates
from wagelens.llm.subwords import END_ID, WORD_BPE, get_tokenizer_path
from wagelens.llm.tables import sample_labelled_texts, read_table
from wagelens.llm.toxicity import ToxicityScorer
from wagelens.operators.checkpoints import releasing_checkpoints
from wagelens.sources.storage import CreatedFolderTracker, new_run_folder
from wagelens.sources.tables import save_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table in ``sf_dir``.

    Null and empty texts are kept. If no document is labelled toxic, all rows are kept.
    """
    examples = sample_labelled_texts(docs, read_table(spark, sf_dir, "labels"), "toxic")
    return ToxicityScorer.fit(docs, examples).keep_harmless(docs)


def remove_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or have no confident language prediction.

    The model is trained on the ``lang`` column. A null ``lang`` alone does not drop a row.
    """
    return LanguageIdentifier.fit(docs).keep_identified(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest ``doc_id`` per group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's tokens into sequences whose lengths are powers of two, up to 2048."""
    return pack(docs, get_tokenizer_path(WORD_BPE), END_ID, max_length=2048)


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", remove_unidentified),
    ("simhash_near_dedup", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed sequences.

    Each stage's output is written to shared storage as Parquet and read back, so executor loss
    only recomputes part of one stage. That output is deleted as soon as the next stage completes.
    """
    docs = read_table(spark, sf_dir, "documents")
    folder_tracker = CreatedFolderTracker(spark)
    for name, stage in STAGES:
        folder = new_run_folder(spark, "corpus")
        folder_tracker.create(folder)
        with releasing_checkpoints(spark):
            docs = save_table(stage(spark, docs, sf_dir), folder, name)
        folder_tracker.discard(keep=frozenset({folder}))
    return docs
