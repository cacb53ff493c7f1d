"""Normalize state names using mappings inferred from the location strings.

A posting's raw state is parsed from its location, so one region is ranked separately under its
code, its name and each of its metro areas. These variants can be merged without a gazetteer:

* ``Town, CODE`` maps a town to a state code.
* ``Town, Region, Country`` then maps a region name to that code.
* ``Region, Country`` and ``Greater Town Area`` are matched against the names learned above.

Unmatched locations, such as a whole country, remain separate groups. Everything after the first
aggregation works on distinct locations rather than on postings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    max_by,
    nullif,
    posexplode,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    trim,
    try_divide,
    upper,
    when,
)

from wagelens.functions.postings import nullify_salary_outliers, state_of
from wagelens.functions.text import UNKNOWN
from wagelens.operators.checkpoints import Measured, checkpoint, measure
from wagelens.operators.joins import lookup
from wagelens.operators.ranking import rank_descending
from wagelens.plans.prepare.preparation import deduplicate_jobs

# A state code: two or three letters.
_STATE_CODE_PATTERN = r"^\p{L}{2,3}$"


def _key(name: Column) -> Column:
    """Normalize a name to a join key of upper-case words separated by single spaces."""
    normalized = regexp_replace(upper(name), r"[^\p{L}\p{M}\p{N}]+", " ")
    return nullif(trim(normalized), lit(""))


def _select_majority_code(votes: DataFrame) -> DataFrame:
    """Given ``(name, code, votes)`` rows, select the code with a strict majority for each name."""
    vote_counts = votes.groupBy("name", "code").agg(F.sum("votes").alias("votes"))
    top_codes = vote_counts.groupBy("name").agg(
        max_by("code", "votes").alias("code"),
        (F.max("votes") * 2 > F.sum("votes")).alias("wins"),
    )
    return top_codes.filter("wins AND name IS NOT NULL").drop("wins")


def _build_place_name_lookup(locations: DataFrame) -> Measured:
    """Build a lookup from ``name`` to state ``code`` and ``kind`` (code, region or town)."""
    with_code = locations.filter(col("second").rlike(_STATE_CODE_PATTERN))
    codes = with_code.select(col("second").alias("name"), col("second").alias("code"))
    town_votes = with_code.select("first", "second", "job_count").toDF(
        "name", "code", "votes"
    )
    towns = measure(_select_majority_code(town_votes))

    with_region = locations.filter("pieces >= 3").withColumnRenamed("first", "name")
    matched = lookup(with_region, towns, ["name"]).filter(isnotnull("code"))
    regions = _select_majority_code(
        matched.select("second", "code", "job_count").toDF("name", "code", "votes")
    )

    # The kinds sort in priority order, so a region takes precedence over a town of the same name.
    names = (
        codes.withColumn("kind", lit("code"))
        .unionByName(regions.withColumn("kind", lit("region")))
        .unionByName(towns.rows.withColumn("kind", lit("town")))
    )
    resolved = names.groupBy("name").agg(F.min(struct("kind", "code")).alias("meaning"))
    return measure(resolved.select("name", "meaning.*"))


def _extract_ngrams(locations: DataFrame, lengths: Column) -> DataFrame:
    """Extract word n-grams of the given lengths from each location's first two segments."""
    segments = posexplode(array("second", "first")).alias("piece", "text")
    start, length = col("start"), col("length")
    return (
        locations.select("location", "pieces", "second", segments)
        .filter(isnotnull("text"))
        .withColumns({"words": split("text", " "), "lengths": lengths})
        .withColumn("length", explode("lengths"))
        .filter(length <= size("words"))
        .withColumn("start", explode(sequence(lit(1), size("words") - length + 1)))
        .withColumn("name", concat_ws(" ", F.slice("words", start, length)))
    )


def _identifies_state() -> Column:
    """Return whether a matched name identifies the state, given its position in the location."""
    kind = col("kind")
    after_comma = (kind == "region") | ((kind == "code") & (col("start") == 1))
    # Avoid false matches: "La Crosse" is not in LA, and a town followed by an unknown place is
    # treated as a foreign town of the same name.
    before_comma = (
        when(kind == "code", col("name") == col("text"))
        .when(kind == "town", isnull("second"))
        .otherwise(kind == "region")
    )
    return when(col("piece") == 0, after_comma).when(col("pieces") < 3, before_comma)


def map_locations(postings: DataFrame) -> DataFrame:
    """Return one row per location, with its raw ``state``, ``merged_state`` and match type.

    ``matched_by`` is the kind of name matched (``code``, ``region`` or ``town``), or ``none``.
    Matches in the second comma-separated segment take precedence over those in the first, with
    ties broken by earliest position, then longest name.
    """
    jobs = deduplicate_jobs(
        postings, "location", nullify_salary_outliers().alias("salary")
    )
    segments = split("location", ",")
    locations = checkpoint(
        jobs.groupBy("location").agg(
            count("*").alias("job_count"),
            count("salary").alias("salaried_count"),
            F.sum(col("salary").cast("decimal(28,12)")).alias("salary_total"),
            size(segments).alias("pieces"),
            _key(get(segments, 0)).alias("first"),
            _key(get(segments, 1)).alias("second"),
        )
    )
    names = _build_place_name_lookup(locations)
    lengths = names.rows.agg(collect_set(size(split("name", " ")))).scalar()
    matches = lookup(_extract_ngrams(locations, lengths), names, ["name"]).filter(
        _identifies_state()
    )
    precedence = struct("piece", "start", -col("length"), "kind", "code")
    best_matches = matches.groupBy("location").agg(F.min(precedence).alias("best"))
    return locations.join(best_matches, "location", "left").select(
        "location",
        state_of().alias("state"),
        coalesce("best.code", _key(state_of()), lit(UNKNOWN.upper())).alias(
            "merged_state"
        ),
        coalesce("best.kind", lit("none")).alias("matched_by"),
        "job_count",
        "salaried_count",
        "salary_total",
    )


def rank_merged_states(locations: DataFrame) -> DataFrame:
    """Rank the merged states from ``map_locations`` by mean salary, excluding outliers.

    Groups not matched to a state code, such as a whole country or ``UNKNOWN``, are returned
    unranked, with ``is_region`` set to false.
    """
    mean_salary = try_divide(
        F.sum("salary_total").cast("double"), F.sum("salaried_count")
    )
    states = locations.groupBy("merged_state").agg(
        bool_or(col("matched_by") != "none").alias("is_region"),
        count_distinct("state").alias("spelling_count"),
        F.sum("job_count").alias("job_count"),
        F.sum("salaried_count").alias("salaried_count"),
        mean_salary.alias("avg_salary"),
    )
    with_sort_key = states.withColumn("_pay", when(col("is_region"), col("avg_salary")))
    return rank_descending(with_sort_key, "_pay", "merged_state", "salary_rank").drop(
        "_pay"
    )


def normalize_state_names(postings: DataFrame) -> DataFrame:
    """Return each location's merged state, with that state's job count, mean salary and rank."""
    locations = checkpoint(map_locations(postings))
    states = rank_merged_states(locations).select(
        "merged_state",
        col("job_count").alias("merged_job_count"),
        col("avg_salary").alias("merged_avg_salary"),
        col("salary_rank").alias("merged_salary_rank"),
    )
    return lookup(
        locations.drop("salaried_count", "salary_total"), states, ["merged_state"]
    )
