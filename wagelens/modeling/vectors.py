"""``pyspark.ml`` feature pipelines: one-hot encoding, vector assembly and standardization."""

import numpy as np
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import (
    OneHotEncoder,
    OneHotEncoderModel,
    SQLTransformer,
    StandardScaler,
    VectorAssembler,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    get,
    lit,
    sqrt,
    struct,
    transform,
    unwrap_udt,
)

from wagelens.functions.columns import ColumnOrName
from wagelens.modeling.design import Design
from wagelens.sources.tables import create_small_dataframe

RAW_FEATURES = "raw_features"
FEATURES = "features"

# Dense vector values materialized and written per task: about 400 MB before compression.
_DENSE_VALUES_PER_TASK = 50_000_000

# The name, mean and standard deviation of every vector slot must fit in one process's memory.
_MAX_SLOTS = 1_000_000


def one_hot_column(category: str) -> str:
    """Return the name of a category's one-hot vector column."""
    return f"{category}_one_hot"


def _slot_column(category: str) -> str:
    return f"{category}_slot"


def compute_block_sizes(df: DataFrame, design: Design) -> dict[str, int]:
    """Return each category's one-hot size, equal to its maximum code as that level is dropped."""
    max_codes = df.agg(*[F.max(name) for name in design.categories]).first()
    codes = zip(design.categories, max_codes, strict=True)
    sizes = {name: max(int(code or 0), 0) for name, code in codes}
    if sum(sizes.values()) > _MAX_SLOTS:
        raise ValueError(
            f"Feature vectors hold at most {_MAX_SLOTS:,} codes; pool rare labels."
        )
    return sizes


def get_fitted_block_sizes(model: PipelineModel, design: Design) -> dict[str, int]:
    """Return the ``compute_block_sizes`` result that a model from this module was fitted with."""
    encoder = next(
        stage for stage in model.stages if isinstance(stage, OneHotEncoderModel)
    )
    return {
        name: n - 1
        for name, n in zip(design.categories, encoder.categorySizes, strict=True)
    }


def fit_encoder(df: DataFrame, design: Design, sizes: dict[str, int]) -> PipelineModel:
    """Fit a pipeline that adds a sparse one-hot vector per category, and ``raw_features``.

    Out-of-range codes encode as all zeros, like the maximum code, so unseen codes cannot make the
    pipeline fail.
    """
    slot_cols = {name: _slot_column(name) for name in sizes}
    clamp_exprs = [
        f"if({name} BETWEEN 0 AND {size}, {name}, {size}) AS {slot_cols[name]}"
        for name, size in sizes.items()
    ]
    one_hot_cols = [one_hot_column(name) for name in sizes]
    stages = [
        SQLTransformer(statement=f"SELECT *, {', '.join(clamp_exprs)} FROM __THIS__"),
        OneHotEncoder(inputCols=list(slot_cols.values()), outputCols=one_hot_cols),
        VectorAssembler(
            inputCols=[*one_hot_cols, *design.numbers], outputCol=RAW_FEATURES
        ),
    ]
    # The encoder only learns the maximum codes, so fit on one row of them to avoid a full scan.
    return Pipeline(stages=stages).fit(_build_max_code_row(df, design, sizes))


def fit_standardizer(
    df: DataFrame, design: Design, sizes: dict[str, int], centre: bool = True
) -> PipelineModel:
    """Extend ``fit_encoder`` with a scaler that is fitted on ``df`` and adds ``features``.

    Each feature is divided by its sample standard deviation; constant features become 0. Centring
    makes the vectors dense. The scaler is the pipeline's last stage.
    """
    encoder = fit_encoder(df, design, sizes)
    scaler = StandardScaler(inputCol=RAW_FEATURES, outputCol=FEATURES, withMean=centre)
    train_df = _ensure_non_empty(df, design, sizes)
    return PipelineModel([*encoder.stages, scaler.fit(encoder.transform(train_df))])


def fit_regressor(df: DataFrame, design: Design, regressor: Estimator) -> PipelineModel:
    """Fit the feature stages and any ``pyspark.ml`` regressor on ``df`` as one pipeline.

    Features are scaled but not centred. This keeps them sparse and does not affect tree models or
    linear models with an intercept.
    """
    sizes = compute_block_sizes(df, design)
    standardizer = fit_standardizer(df, design, sizes, centre=False)
    params = {regressor.featuresCol: FEATURES, regressor.labelCol: design.label}
    model = regressor.fit(
        standardizer.transform(_ensure_non_empty(df, design, sizes)), params
    )
    return PipelineModel([*standardizer.stages, model])


def _ensure_non_empty(
    df: DataFrame, design: Design, sizes: dict[str, int]
) -> DataFrame:
    """Replace empty input, which estimators reject, with one row that likewise has no variance."""
    has_rows = any(sizes.values()) or not df.isEmpty()
    return df if has_rows else _build_max_code_row(df, design, sizes)


def _build_max_code_row(
    df: DataFrame, design: Design, sizes: dict[str, int]
) -> DataFrame:
    columns = (design.label, *design.features)
    row = tuple(float(sizes.get(name, 0)) for name in columns)
    return create_small_dataframe(
        df.sparkSession, [row], ", ".join(f"{name} double" for name in columns)
    )


def repartition_for_dense_vectors(df: DataFrame, vector_size: int) -> DataFrame:
    """Repartition a narrow, keyed ``df`` before expanding each row to ``vector_size`` doubles.

    A centred vector is over a hundred times larger than its source codes, so the input size
    underestimates the workload.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    task_waves = 1 + df.count() * vector_size // (parallelism * _DENSE_VALUES_PER_TASK)
    return df.repartition(parallelism * task_waves, *df.columns)


def nonzero_entries(vector_col: str) -> Column:
    """Return a sparse or dense vector's non-zero entries as ``(position, value)`` structs."""
    vector_struct = unwrap_udt(vector_col)
    entries = transform(
        vector_struct["values"],
        lambda value, idx: struct(
            coalesce(get(vector_struct["indices"], idx), idx).alias("position"),
            value.alias("value"),
        ),
    )
    return F.filter(entries, lambda entry: entry["value"] != 0)


def euclidean_norm(values: ColumnOrName) -> Column:
    """Return the L2 norm of an array of doubles."""
    return sqrt(aggregate(values, lit(0.0), lambda acc, x: acc + x * x))


def standardized_norm(model: PipelineModel, design: Design, values_col: str) -> Column:
    """Return the L2 norm of ``values_col``, the array form of the ``features`` added by ``model``.

    A one-hot block's norm depends only on which slot is set. Norms are precomputed per slot, so
    each row costs one term per categorical or numeric feature, regardless of vector size.
    """
    scaler = model.stages[-1]
    std = scaler.std.toArray()
    scale = np.divide(1.0, std, out=np.zeros_like(std), where=std != 0)
    shift = scaler.mean.toArray() if scaler.getWithMean() else 0.0
    scaled_zeros = (0.0 - shift) * scale
    scaled_ones = (1.0 - shift) * scale

    category_norms, start = [], 0
    for name, size in get_fitted_block_sizes(model, design).items():
        norms = _block_norms(
            scaled_zeros[start : start + size], scaled_ones[start : start + size]
        )
        category_norms.append(get(lit(norms), col(_slot_column(name)).cast("int")))
        start += size
    numeric_values = [
        get(values_col, start + idx) for idx in range(len(design.numbers))
    ]
    return euclidean_norm(array(*category_norms, *numeric_values))


def _block_norms(scaled_zeros: np.ndarray, scaled_ones: np.ndarray) -> np.ndarray:
    """Return a one-hot block's L2 norm with each slot set, followed by its norm with none set."""
    # Use prefix and suffix sums: subtracting a dominant square from the total would lose precision.
    prefix_sums = np.cumsum([0.0, *scaled_zeros**2])
    suffix_sums = np.cumsum([0.0, *scaled_zeros[::-1] ** 2])[::-1]
    return np.sqrt(
        np.append(prefix_sums[:-1] + scaled_ones**2 + suffix_sums[1:], prefix_sums[-1])
    )
