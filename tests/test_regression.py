"""Test all least-squares solvers against dense linear algebra and pyspark.ml."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.regression import LinearRegression
from pyspark.sql.functions import col, lit

from tests import dense
from tests.support import configured
from wagelens import settings
from wagelens.modeling import vectors
from wagelens.modeling.design import Design
from wagelens.modeling.fits import Fit
from wagelens.modeling.forest import ForestModel
from wagelens.modeling.regression import Regression, fit_ridge
from wagelens.sources.tables import create_small_dataframe

DESIGN = Design("pay", categories=("town", "role", "shift"), numbers=("years",))
FOLDS = 2

# Per solver: the memory limit in bytes and the categorical features expected to exceed it.
SOLVERS = {
    "in memory": (10**8, []),
    "one wide": (40_000, ["role"]),
    "two wide": (10_000, ["town", "role"]),
}


@pytest.fixture(scope="module")
def jobs():
    """Generate synthetic jobs skewed towards one town, with non-contiguous role codes."""
    rng = np.random.default_rng(5)
    num_rows = 1_500
    jobs = pd.DataFrame(
        {
            "town": np.where(
                rng.random(num_rows) < 0.4, 0, rng.integers(12, size=num_rows)
            ),
            "role": rng.integers(40, size=num_rows) * 3,
            "shift": rng.integers(3, size=num_rows),
            "years": rng.integers(7, size=num_rows),
        },
        dtype=float,
    )
    noise = rng.normal(0, 5e3, num_rows)
    pay = (
        6e4
        + 9e3 * np.sin(jobs.town)
        + 2e4 * np.cos(jobs.role)
        + 2e3 * jobs.years
        + noise
    )
    return jobs.assign(
        id=range(num_rows), fold=rng.integers(FOLDS, size=num_rows), pay=pay
    )


@pytest.fixture(scope="module")
def rows(spark, jobs):
    return spark.createDataFrame(pa.Table.from_pandas(jobs))


def collect_predictions(model, df):
    return model.predict(df).orderBy("id").toPandas().prediction.to_numpy()


def make_regression(spark, solver, df, design=DESIGN):
    memory_bytes, expected_wide = SOLVERS[solver]
    limits = (settings.SOLVER_BYTES, settings.DENSE_SOLVER_BYTES)
    with configured(spark, {limit.key: str(memory_bytes) for limit in limits}):
        regression = Regression(df, design, "fold", FOLDS)
    assert regression.wide == expected_wide
    return regression


@pytest.mark.parametrize(
    ("solver", "fit"),
    [
        ("in memory", Fit()),
        ("in memory", Fit(10.0, hold_out=1)),
        ("in memory", Fit(without=("role", "years"))),
        ("one wide", Fit()),
        ("one wide", Fit(10.0, ("town",), hold_out=1)),
        ("one wide", Fit(without=("role",))),
        ("two wide", Fit(10.0, hold_out=1)),
    ],
)
def test_fits_match_dense_least_squares(spark, jobs, rows, solver, fit):
    regression = make_regression(spark, solver, rows)
    design = DESIGN.without(*fit.without)
    expected = dense.predict_ridge(jobs, design, fit.penalty, jobs.fold != fit.hold_out)
    assert collect_predictions(regression.model(fit), rows) == pytest.approx(
        expected, abs=0.01
    )

    errors = (jobs.pay - expected) ** 2
    eval_errors = errors if fit.hold_out is None else errors[jobs.fold == fit.hold_out]
    assert regression.squared_errors([fit]) == pytest.approx(
        [eval_errors.sum()], rel=1e-6
    )


@pytest.mark.parametrize("solver", ["in memory", "one wide"])
def test_centred_effects_match_constrained_optimum(spark, jobs, rows, solver):
    design = DESIGN.without("years")
    model = make_regression(spark, solver, rows, design).model(Fit(10.0, centred=True))
    effects = {
        (row.feature, row.code): row.weight for row in model.effects.rows.collect()
    }
    assert effects == pytest.approx(
        dense.fit_centred_effects(jobs, design, 10.0), abs=0.01
    )
    assert model.intercept == pytest.approx(jobs.pay.mean())


def test_rmse_matches_spark_ml_on_feature_vectors(rows):
    indexed_df = rows.withColumn("role", col("role") / 3)
    encoder = vectors.fit_encoder(
        indexed_df, DESIGN, vectors.compute_block_sizes(indexed_df, DESIGN)
    )
    spark_ml = LinearRegression(featuresCol=vectors.RAW_FEATURES, labelCol="pay")
    expected = spark_ml.fit(encoder.transform(indexed_df)).summary.rootMeanSquaredError
    errors = Regression(rows, DESIGN).rmse({"all": [Fit()]})
    assert errors["all"] == pytest.approx(expected, rel=1e-8)


def test_handles_collinear_features_and_constant_labels(jobs, rows):
    collinear_df = rows.withColumns({"role": col("town"), "years": lit(0.0)})
    expected = dense.predict_ridge(jobs, DESIGN.without("role", "years"))
    assert collect_predictions(
        Regression(collinear_df, DESIGN).model(Fit()), collinear_df
    ) == pytest.approx(expected)
    assert Regression(rows.withColumn("pay", lit(85200.4)), DESIGN).squared_errors(
        [Fit()]
    ) == [0]


def test_wide_solver_job_count_is_independent_of_penalty_count(spark, rows):
    def count_spark_jobs(penalties):
        regression = make_regression(spark, "one wide", rows)
        job_group = f"{len(penalties)} penalties"
        spark.sparkContext.setJobGroup(job_group, job_group)
        regression.rmse(
            {p: [Fit(p, hold_out=fold) for fold in range(FOLDS)] for p in penalties}
        )
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    assert 0 < count_spark_jobs([1.0]) == count_spark_jobs([0.1, 1.0, 10.0, 100.0])


@pytest.mark.parametrize("solver", SOLVERS)
def test_rejects_nan_feature(spark, rows, solver):
    nan_df = rows.withColumn("years", lit(float("nan")))
    with pytest.raises(ValueError, match="finite"):
        make_regression(spark, solver, nan_df).model(Fit())


def test_save_and_load_preserves_predictions_including_unseen_codes(
    spark, rows, tmp_path, any_size
):
    unseen_records = [(-1, 999.0, None, 0.0, 3.0)]
    schema = "id bigint, town double, role double, shift double, years double"
    test_df = create_small_dataframe(spark, unseen_records, schema).unionByName(
        rows.drop("pay", "fold")
    )
    linear = fit_ridge(rows, DESIGN)
    forest = ForestModel.fit(
        Regression(rows, DESIGN).cells, "pay", linear, tree_count=3
    )
    for model in (linear, forest):
        model.save(str(tmp_path))
        expected = collect_predictions(model, test_df)
        assert np.isfinite(expected).all()
        assert collect_predictions(
            type(model).load(spark, str(tmp_path)), test_df
        ) == pytest.approx(expected)
