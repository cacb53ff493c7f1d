"""Map rare titles and title variants to the common title that they contain."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    isnotnull,
    lit,
    lower,
    nullif,
    regexp_replace,
    sequence,
    size,
    split,
    trim,
)

from wagelens.functions.columns import record
from wagelens.operators.checkpoints import checkpoint, measure
from wagelens.operators.joins import lookup
from wagelens.plans.prepare.preparation import (
    DEFAULT_RULES,
    PreparationRules,
    deduplicate_jobs,
)


def standardize_titles(
    postings: DataFrame, rules: PreparationRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per raw title, with its ``clean_title``, ``standard_title`` and job counts.

    A clean title is normalized to lower-case words, and is common if it has at least
    ``rules.min_title_jobs`` jobs. The standard title is the common title it contains with the most
    words, with ties broken by highest job count, then alphabetically. Matching joins on word
    n-grams to avoid a cross join of titles.
    """
    normalized = trim(regexp_replace(lower("title"), r"[^\p{L}\p{N}]+", " "))
    titles = checkpoint(
        deduplicate_jobs(postings, "title")
        .groupBy("title")
        .agg(
            count("*").alias("job_count"),
            nullif(normalized, lit("")).alias("clean_title"),
        )
    )
    cleaned = (
        titles.groupBy("clean_title").agg(F.sum("job_count").alias("jobs")).dropna()
    )
    matches = _find_best_matches(
        cleaned, cleaned.filter(col("jobs") >= rules.min_title_jobs)
    )
    matched = lookup(titles, matches, ["clean_title"])
    totals = matched.groupBy("standard_title").agg(
        F.sum("job_count").alias("standard_jobs")
    )
    return lookup(matched, totals, ["standard_title"])


def _find_best_matches(clean_titles: DataFrame, common_titles: DataFrame) -> DataFrame:
    title_lookup = measure(common_titles.toDF("phrase", "phrase_jobs"))
    lengths = title_lookup.rows.agg(collect_set(size(split("phrase", " ")))).scalar()
    length = col("length")
    last_start = size("words") - col("length") + 1
    ngrams = (
        clean_titles.withColumns(
            {"words": split("clean_title", " "), "lengths": lengths}
        )
        .withColumn("length", explode("lengths"))
        .filter(last_start >= 1)
        .withColumn("start", explode(sequence(lit(1), last_start)))
        .select(
            "clean_title", length, concat_ws(" ", F.slice("words", "start", length))
        )
        .toDF("clean_title", "length", "phrase")
    )
    matches = lookup(ngrams, title_lookup, ["phrase"]).filter(isnotnull("phrase_jobs"))
    precedence = record(words=-length, jobs=-col("phrase_jobs"), phrase="phrase")
    return matches.groupBy("clean_title").agg(
        F.min(precedence)["phrase"].alias("standard_title")
    )
