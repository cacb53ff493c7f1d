"""Queries that run each corpus operator on a table in a data directory and return compact results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    btrim,
    coalesce,
    col,
    concat,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    to_json,
    zeroifnull,
)

from wagelens.llm import license_rules, packing, simhash
from wagelens.llm.chunked_bpe import ChunkedBpe
from wagelens.llm.language_id import LanguageIdentifier
from wagelens.llm.license_rules import Rule
from wagelens.llm.licenses import scan_licenses
from wagelens.llm.lm_scoring import LmScorer
from wagelens.llm.neighbours import NeighbourIndex
from wagelens.llm.sharding import HashRing, assign_shards
from wagelens.llm.subwords import BYTE_BPE, END_ID, WORD_BPE, get_tokenizer_path
from wagelens.llm.tables import in_fold, sample_labelled_texts, read_table
from wagelens.llm.toxicity import THRESHOLD, ToxicityScorer
from wagelens.llm.word_baseline import with_baseline_score, count_words

# The licence report counts every occurrence of these phrases, even inside a stronger detection.
_LICENSE_PHRASE_RULES = (
    Rule("mit", license_rules.NAME, "mit", "under the mit license"),
    Rule("apache-2", license_rules.VERSION, "apache", "apache license version 2"),
    Rule("cc-by-nc", license_rules.NAME, "cc", "cc by nc"),
)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards whose row counts differ by at most one."""
    doc_stats = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (zeroifnull(octet_length("text")).cast("long") + 1).alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
    )
    return assign_shards(doc_stats, HashRing(shards=8)).select(
        *doc_stats.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "home_shard",
    )


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's byte-level BPE token ids and decoded text."""
    bpe = ChunkedBpe(spark, get_tokenizer_path(BYTE_BPE))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.encode(docs, decode=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(btrim(to_json("ids"), lit("[]")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "shared_bytes",
    )


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under an attention model and a word-frequency baseline.

    Both are trained on 80% of the documents; the rest are flagged as held out.
    """
    docs = read_table(spark, data_dir, "documents")
    docs = docs.select("doc_id", "text", in_fold(1, 5).alias("held_out"))
    train_docs = docs.filter(~col("held_out"))
    word_counts = count_words(train_docs)
    scorer = LmScorer.fit(train_docs, get_tokenizer_path(BYTE_BPE))
    return with_baseline_score(
        docs, word_counts, alongside=[scorer.annotation()]
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_subwords",
        "perplexity",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return NeighbourIndex(embeddings).search(
        embeddings.filter(col("vec_id") % 100 == 0), k=10
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split documents into chunks, one sequence each, with a checksum of their token ids."""
    docs = read_table(spark, data_dir, "documents")
    return packing.pack(docs, get_tokenizer_path(WORD_BPE), END_ID).drop("ids")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(2, 4)
    )
    identifier = LanguageIdentifier.fit(docs.filter(~col("held_out")))
    return identifier.identify(docs.select("doc_id", "held_out", "text")).drop("text")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out 20% of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    docs = docs.select("doc_id", in_fold(0, 5).alias("held_out"), "text")
    train_docs = docs.filter(~col("held_out"))
    examples = sample_labelled_texts(
        train_docs, read_table(spark, data_dir, "labels"), "toxic"
    )
    scored = ToxicityScorer.fit(train_docs, examples).score(docs).drop("text")
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def report_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licence labels and the match positions of three tracked phrases."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scanned = scan_licenses(docs, (*_LICENSE_PHRASE_RULES, *license_rules.RULES))
    phrase_matches = F.filter(
        "detections", lambda detection: detection["rule"] < len(_LICENSE_PHRASE_RULES)
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size(phrase_matches).cast("long").alias("n_base"),
        array_min(phrase_matches["first_word"]).alias("first_word"),
        array_max(phrase_matches["first_word"]).alias("last_word"),
        _join_distinct_labels(phrase_matches["label"]).alias("base_labels"),
        _join_distinct_labels(concat(phrase_matches["label"], "licenses")).alias(
            "labels"
        ),
        "score",
    )


def _join_distinct_labels(labels: Column) -> Column:
    return array_join(array_sort(array_distinct(labels)), ",")
