"""Pipeline stages that build, write and summarize feature vectors.

Mean-centring produces dense vectors, expanding a posting's five inputs into hundreds of doubles.
Vectors are therefore built in the tasks that write them and are never shuffled or joined.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    col,
    element_at,
    get,
    lit,
    size,
    unwrap_udt,
    when,
)

from wagelens.functions.postings import SALARY
from wagelens.functions.sampling import TRAIN
from wagelens.modeling import vectors
from wagelens.modeling.vectors import FEATURES, RAW_FEATURES
from wagelens.operators.concurrency import run_concurrently
from wagelens.plans.features.inputs import (
    FACTORS,
    SALARY_DESIGN,
    count_rows,
    has_features,
    split_rows,
    filter_usable_rows,
)
from wagelens.sources.reports import write_report
from wagelens.sources.storage import join_path
from wagelens.sources.tables import (
    save_table,
    create_small_dataframe,
    with_two_level_lists,
)

_BLOCKS = {
    name: column
    for name, column in FACTORS.items()
    if column in SALARY_DESIGN.categories
}
_VECTORS = "feature_vectors"
_MODEL = "feature_model"
_SCALING_SCHEMA = "position int, block string, code int, mean double, stddev double"


def _width(sizes: dict[str, int]) -> int:
    return sum(sizes.values()) + len(SALARY_DESIGN.numbers)


def _one_hot_encode(prepared: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    usable_df = filter_usable_rows(prepared)
    sizes = vectors.compute_block_sizes(usable_df, SALARY_DESIGN)
    return (
        vectors.fit_encoder(usable_df, SALARY_DESIGN, sizes).transform(usable_df),
        sizes,
    )


def write_one_hot(prepared: DataFrame, output: str, key: str = "row_id") -> DataFrame:
    """Overwrite ``output/one_hot`` with three one-hot vectors per usable row and return them.

    Each ``<block>_vector`` comes with its ``<block>_size`` and its active index, ``<block>_slot``,
    which is null for the dropped category.
    """
    encoded_df, sizes = _one_hot_encode(prepared)
    columns = []
    for block, column in _BLOCKS.items():
        vector_col = vectors.one_hot_column(column)
        columns += [
            lit(sizes[column]).alias(f"{block}_size"),
            get(unwrap_udt(vector_col)["indices"], 0).alias(f"{block}_slot"),
            col(vector_col).alias(f"{block}_vector"),
        ]
    return save_table(encoded_df.select(key, *columns), output, "one_hot")


def assemble(prepared: DataFrame, key: str = "row_id") -> DataFrame:
    """Return the ``label`` and unscaled ``raw_features`` of each usable row.

    The indices and values of the vector's non-zero entries are also included as two arrays.
    """
    encoded_df, sizes = _one_hot_encode(prepared)
    return encoded_df.withColumn(
        "entries", vectors.nonzero_entries(RAW_FEATURES)
    ).select(
        key,
        col(SALARY).alias("label"),
        lit(_width(sizes)).alias("feature_count"),
        col("entries.position").alias("positions"),
        col("entries.value").alias("feature_values"),
        RAW_FEATURES,
    )


def _build_scaling_table(
    spark: SparkSession, model: PipelineModel, sizes: dict[str, int]
) -> DataFrame:
    slots = [
        (block, code)
        for block, column in FACTORS.items()
        for code in (range(sizes[column]) if column in sizes else [None])
    ]
    scaler = model.stages[-1]
    stats = zip(
        slots,
        scaler.mean.toArray().tolist(),
        scaler.std.toArray().tolist(),
        strict=True,
    )
    records = [
        (index, *slot, mean, stddev) for index, (slot, mean, stddev) in enumerate(stats)
    ]
    return create_small_dataframe(spark, records, _SCALING_SCHEMA)


def compute_scaling_statistics(prepared: DataFrame) -> DataFrame:
    """Compute the mean and sample standard deviation of each feature over all usable rows."""
    spark = prepared.sparkSession
    usable_df = filter_usable_rows(prepared)
    if usable_df.isEmpty():
        return create_small_dataframe(spark, [], _SCALING_SCHEMA)
    sizes = vectors.compute_block_sizes(usable_df, SALARY_DESIGN)
    return _build_scaling_table(
        spark, vectors.fit_standardizer(usable_df, SALARY_DESIGN, sizes), sizes
    )


def write_scaled(prepared: DataFrame, output: str, key: str = "row_id") -> DataFrame:
    """Fit the feature pipeline on all usable rows and return their standardized ``features``.

    Each row also includes summary statistics for its vector. The rows are written to
    ``output/feature_vectors`` and the fitted pipeline to ``output/feature_model``.
    """
    usable_df = filter_usable_rows(prepared)
    return _fit_and_write(usable_df, usable_df, output, [key])


def write_training_features(
    prepared: DataFrame, output: str, key: str = "row_id"
) -> DataFrame:
    """Write features like ``write_scaled``, but fit only on the training set of an 80/20 split.

    Row counts are also written to ``output/features.md``. A rerun overwrites all outputs.
    """
    spark = prepared.sparkSession
    split_df = split_rows(prepared, key)
    sections = {"Rows": count_rows(prepared, key)}
    features_df, _ = run_concurrently(
        spark,
        lambda: _fit_and_write(
            split_df, split_df.filter(col("split") == TRAIN), output, [key, "split"]
        ),
        lambda: write_report(spark, output, "features", "Salary features", sections),
    )
    return features_df


def fit_features(prepared: DataFrame, output: str) -> None:
    """Fit the encoder, assembler and scaler on usable rows; overwrite ``output/feature_model``."""
    _save_model(_fit(filter_usable_rows(prepared)), output)


def load_feature_model(output: str) -> PipelineModel:
    """Load the fitted pipeline that this module saved in ``output``. It adds ``features``."""
    return PipelineModel.load(join_path(output, _MODEL))


def apply_features(prepared: DataFrame, output: str, key: str = "row_id") -> DataFrame:
    """Write features like ``write_scaled``, using the model saved in ``output`` without refitting.

    Applies to all rows with no null input features. Unseen category codes are one-hot encoded as
    all zeros.
    """
    return _write_vectors(
        prepared.filter(has_features()), load_feature_model(output), output, [key]
    )


def _fit(train_df: DataFrame) -> PipelineModel:
    return vectors.fit_standardizer(
        train_df, SALARY_DESIGN, vectors.compute_block_sizes(train_df, SALARY_DESIGN)
    )


def _save_model(model: PipelineModel, output: str) -> None:
    model.write().overwrite().save(join_path(output, _MODEL))


def _fit_and_write(
    rows: DataFrame, train_df: DataFrame, output: str, keys: list[str]
) -> DataFrame:
    model = _fit(train_df)
    labelled_df = rows.withColumnRenamed(SALARY, "label")
    features_df, _ = run_concurrently(
        rows.sparkSession,
        lambda: _write_vectors(labelled_df, model, output, [*keys, "label"]),
        lambda: _save_model(model, output),
    )
    return features_df


def _write_vectors(
    rows: DataFrame, model: PipelineModel, output: str, passthrough_cols: list[str]
) -> DataFrame:
    sizes = vectors.get_fitted_block_sizes(model, SALARY_DESIGN)
    input_df = rows.select(*passthrough_cols, *SALARY_DESIGN.features)
    scaled_df = model.transform(
        vectors.repartition_for_dense_vectors(input_df, _width(sizes))
    )
    summary_cols = _vector_summary_columns(model, sizes)
    summary_df = scaled_df.withColumn("values", vector_to_array(FEATURES)).withColumns(
        summary_cols
    )
    output_df = with_two_level_lists(
        summary_df.select(*passthrough_cols, FEATURES, *summary_cols)
    )
    return save_table(output_df, output, _VECTORS)


def _vector_summary_columns(
    model: PipelineModel, sizes: dict[str, int]
) -> dict[str, Column]:
    """Summarize the ``values`` array so a vector can be validated without reading it in full."""
    active_slot_cols, offset = {}, 0
    for block, column in _BLOCKS.items():
        code = col(column)
        value = get("values", code.cast("int") + offset)
        active_slot_cols[f"{block}_scaled"] = when(
            (code >= 0) & (code < sizes[column]), value
        )
        offset += sizes[column]
    return {
        "feature_count": size("values"),
        "first_scaled": element_at("values", 1),
        **active_slot_cols,
        "level_scaled": element_at("values", -2),
        "remote_scaled": element_at("values", -1),
        "max_scaled": array_max("values"),
        "feature_norm": vectors.standardized_norm(model, SALARY_DESIGN, "values"),
    }
