"""Test feature and model jobs against dense reference implementations and on held-out data."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import col, lit, when

from tests import dense
from tests.support import configured, to_sorted_tuples
from wagelens import settings
from wagelens.functions.postings import SALARY
from wagelens.functions.sampling import assign_split
from wagelens.modeling.design import Design
from wagelens.plans.export.files import write_prepared
from wagelens.plans.features import building
from wagelens.plans.features.inputs import FACTORS, SALARY_DESIGN, filter_usable_rows
from wagelens.plans.features.queries import train_test_split
from wagelens.plans.models import queries, ranges, scoring, training
from wagelens.sources.csv_files import read_lines
from wagelens.sources.tables import load_table
from wagelens.streaming.queries import stream_score_postings


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    """Return the realistic data directory, or the edge-case one with large-data strategies enabled."""
    if request.param == "awkward_dir":
        request.getfixturevalue("as_if_huge")
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def prepared(spark, sample_dir):
    return load_table(spark, sample_dir, "prepared_jobs")


def to_indexed_pandas(df, index_col="row_id"):
    return df.toArrow().to_pandas().set_index(index_col).sort_index()


def test_split_covers_all_rows_and_keeps_ratio_across_subsets(spark, data_dir):
    jobs = pd.read_parquet(f"{data_dir}/prepared_jobs.parquet")
    result = to_indexed_pandas(train_test_split(spark, data_dir))
    assert list(result.index) == sorted(jobs.row_id[jobs.salary_source == "Original"])

    midpoint = len(result) // 2
    state_subsets = [subset for _, subset in result.groupby("state")]
    for subset in [
        result,
        result.iloc[:midpoint],
        result.iloc[midpoint:],
        *state_subsets,
    ]:
        assert abs((subset.split == "train").mean() - 0.8) <= 2 / math.sqrt(len(subset))


def test_feature_vectors_are_standardized_with_training_statistics(
    spark, data_dir, tmp_path
):
    prepared = load_table(spark, data_dir, "prepared_jobs")
    features_df = building.write_training_features(prepared, str(tmp_path))
    result = to_indexed_pandas(
        features_df.withColumn("features", vector_to_array("features"))
    )
    jobs = dense.load_model_input(data_dir)
    is_training = result.split == "train"

    one_hot_blocks = [
        jobs[[name]].to_numpy() == np.arange(jobs[name][is_training].max())
        for name in SALARY_DESIGN.categories
    ]
    unscaled = np.column_stack([*one_hot_blocks, jobs[list(SALARY_DESIGN.numbers)]])
    train_std = unscaled[is_training].std(axis=0, ddof=1)
    expected = (unscaled - unscaled[is_training].mean(axis=0)) / np.where(
        train_std, train_std, np.inf
    )

    np.testing.assert_allclose(np.stack(result.features), expected, atol=1e-9)
    np.testing.assert_allclose(result.feature_norm, np.linalg.norm(expected, axis=1))
    np.testing.assert_allclose(
        result[["level_scaled", "remote_scaled"]], expected[:, -2:]
    )
    counts_row = f"| {prepared.count()} | {len(jobs)} | {is_training.sum()} | {(~is_training).sum()} |"
    assert counts_row in (tmp_path / "features.md").read_text()

    transformed = building.load_feature_model(str(tmp_path)).transform(
        filter_usable_rows(prepared)
    )
    reloaded = to_indexed_pandas(
        transformed.select("row_id", vector_to_array("features").alias("features"))
    )
    np.testing.assert_array_equal(
        np.stack(reloaded.features), np.stack(result.features)
    )


def test_training_matches_dense_ridge_fit_on_training_set(spark, data_dir, tmp_path):
    prepared = load_table(spark, data_dir, "prepared_jobs")
    result = to_indexed_pandas(training.train(prepared.repartition(3), str(tmp_path)))
    is_training = result.split == "train"
    expected = dense.predict_ridge(
        dense.load_model_input(data_dir), SALARY_DESIGN, 1.0, is_training
    )
    np.testing.assert_allclose(result.prediction, expected, rtol=1e-6)

    test_df = result[result.split == "test"]
    np.testing.assert_allclose(
        result.test_rmse, dense.rmse(test_df.label, test_df.prediction)
    )
    np.testing.assert_allclose(
        result.test_r2, dense.r_squared(test_df.label, test_df.prediction)
    )
    assert f"| test_rows | {len(test_df)} |" in (tmp_path / "model.md").read_text()
    reloaded = training.load_model(spark, str(tmp_path)).predict(
        filter_usable_rows(prepared)
    )
    np.testing.assert_allclose(
        to_indexed_pandas(reloaded).prediction, result.prediction
    )


def test_salary_model_exceeds_minimum_r2_on_test_set(spark, sample_dir):
    assert queries.train_salary_model(spark, sample_dir).first().test_r2 > 0.4


def test_spark_ml_regressor_matches_dense_rmse_and_generalizes(spark, sample_dir):
    metrics = {
        row.split: row
        for row in queries.evaluate_salary_model(spark, sample_dir).collect()
    }
    jobs = dense.load_model_input(sample_dir).join(
        to_indexed_pandas(train_test_split(spark, sample_dir)).split
    )
    train_df = jobs[jobs.split == "train"]
    expected_rmse = dense.rmse(
        train_df[SALARY], dense.predict_ridge(train_df, SALARY_DESIGN)
    )
    assert metrics["train"].rmse == pytest.approx(expected_rmse, rel=1e-4)
    assert metrics["test"].row_count == len(jobs) - len(train_df)
    assert metrics["train"].r2 > metrics["test"].r2 > 0.4


def test_comparison_saves_best_model(spark, prepared, tmp_path):
    result = to_indexed_pandas(training.compare(prepared, str(tmp_path)))
    for _, model_df in result.groupby("model"):
        test_df = model_df[model_df.split == "test"]
        np.testing.assert_allclose(
            model_df.test_rmse, dense.rmse(test_df.label, test_df.prediction)
        )
        assert dense.r_squared(test_df.label, test_df.prediction) > 0.4
    assert result.is_best.equals(result.test_rmse == result.test_rmse.min())

    reloaded = training.load_model(spark, str(tmp_path)).predict(
        filter_usable_rows(prepared)
    )
    np.testing.assert_allclose(
        to_indexed_pandas(reloaded).prediction, result[result.is_best].prediction
    )
    assert (tmp_path / "comparison.md").read_text().count("R-squared") == 2


def test_compared_models_are_independent_of_test_labels_and_row_order(
    spark, awkward_dir, tmp_path
):
    prepared = load_table(spark, awkward_dir, "prepared_jobs")
    is_test = assign_split("row_id") == "test"
    perturbed = prepared.withColumn(SALARY, col(SALARY) * when(is_test, 9).otherwise(1))
    before, after = (
        training.compare(jobs, str(tmp_path))
        .orderBy("row_id", "model")
        .toPandas()
        .prediction
        for jobs in (prepared, perturbed.repartition(5))
    )
    assert np.isfinite(before).all()
    np.testing.assert_allclose(before, after)


def test_tuning_matches_dense_cross_validation(spark, data_dir, tmp_path):
    prepared = load_table(spark, data_dir, "prepared_jobs")
    result = to_indexed_pandas(training.tune(prepared, str(tmp_path)))
    jobs = dense.load_model_input(data_dir)

    def predict_out_of_fold(penalty):
        train_masks = [result.fold != fold for fold in range(5)]
        fold_predictions = [
            dense.predict_ridge(jobs, SALARY_DESIGN, penalty, mask)
            for mask in train_masks
        ]
        return np.choose(result.fold, fold_predictions)

    cv_predictions = {
        penalty: predict_out_of_fold(penalty) for penalty in training.PENALTIES
    }
    best_penalty = min(
        cv_predictions,
        key=lambda penalty: dense.rmse(result.label, cv_predictions[penalty]),
    )
    assert set(result.penalty) == {best_penalty}
    np.testing.assert_allclose(
        result.prediction, cv_predictions[best_penalty], rtol=1e-6
    )
    np.testing.assert_allclose(
        result.cv_rmse, dense.rmse(result.label, cv_predictions[best_penalty])
    )

    refitted = to_indexed_pandas(
        training.load_model(spark, str(tmp_path)).predict(filter_usable_rows(prepared))
    )
    np.testing.assert_allclose(
        refitted.prediction, dense.predict_ridge(jobs, SALARY_DESIGN, best_penalty)
    )
    assert (tmp_path / "tuning.md").read_text().count("| penalty ") == len(
        training.PENALTIES
    ) + 1


def test_feature_importance_matches_dense_ablation(spark, data_dir):
    jobs = dense.load_model_input(data_dir)
    result = queries.feature_group_importance(spark, data_dir).collect()
    assert [row.left_out for row in result] == ["none", *FACTORS]
    for row in result:
        predictions = dense.predict_ridge(
            jobs, SALARY_DESIGN.without(FACTORS.get(row.left_out))
        )
        metrics = dense.rmse(jobs[SALARY], predictions), dense.r_squared(
            jobs[SALARY], predictions
        )
        assert tuple(row)[1:] == pytest.approx((len(jobs), *metrics), rel=1e-9)


def test_segment_errors_match_dense_fit(spark, data_dir):
    jobs = dense.load_model_input(data_dir)
    jobs = jobs.assign(
        fitted=dense.predict_ridge(jobs, SALARY_DESIGN),
        tier=np.select(
            [jobs[SALARY] < 6e4, jobs[SALARY] < 1e5], ["Low", "Mid"], "High"
        ),
    )
    expected = {
        key: (
            len(segment),
            *segment[[SALARY, "fitted"]].mean(),
            dense.rmse(segment[SALARY], segment.fitted),
        )
        for key, segment in jobs.groupby(["tier", FACTORS["level"]])
        if len(segment) >= 30
    }
    result = queries.model_error_by_segment(spark, data_dir).collect()
    assert len(result) == len(expected) > 0
    for row in result:
        assert tuple(row)[2:] == pytest.approx(expected[tuple(row)[:2]], rel=1e-8)


def test_pay_indices_match_constrained_optimum(spark, data_dir):
    jobs = dense.load_model_input(data_dir)
    factors = pd.DataFrame({name: jobs[column] for name, column in FACTORS.items()})
    factors = factors.assign(remote=(factors.remote == 1).astype(int), pay=jobs[SALARY])
    effects = dense.fit_centred_effects(factors, Design("pay", tuple(FACTORS)), 10.0)

    result = queries.salary_effects(spark, data_dir).collect()
    assert {(row.factor, row.code): row.pay_index for row in result} == pytest.approx(
        {key: 1 + effect / factors.pay.mean() for key, effect in effects.items()},
        abs=1e-8,
    )
    assert all(
        row.row_count == (factors[row.factor] == row.code).sum() for row in result
    )


def test_missing_salaries_are_predicted_from_observed_salaries(spark, data_dir):
    jobs = (
        pd.read_parquet(f"{data_dir}/prepared_jobs.parquet")
        .set_index("row_id")
        .sort_index()
    )
    imputed = jobs[jobs.salary_source == "Imputed"]
    result = to_indexed_pandas(queries.predict_missing_salaries(spark, data_dir))
    assert result.has_features.equals(
        imputed[list(FACTORS.values())].notna().all(axis=1)
    )
    assert result.estimated_salary.notna().equals(result.has_features)

    combined_df = pd.concat(
        [imputed[result.has_features], dense.load_model_input(data_dir)]
    )
    expected = dense.predict_ridge(
        combined_df, SALARY_DESIGN, 1.0, combined_df.salary_source == "Original"
    )
    predictions = result.estimated_salary.dropna()
    np.testing.assert_allclose(predictions, expected[: len(predictions)], rtol=1e-6)


def test_scoring_raw_postings_beats_mean_baseline(spark, sample_dir):
    result = queries.score_new_postings(spark, sample_dir).toPandas()
    in_range_df = result[result.stated_salary.between(10_000, 1_000_000)]
    baseline_mae = (
        (in_range_df.stated_salary - dense.load_model_input(sample_dir)[SALARY].mean())
        .abs()
        .mean()
    )
    assert (
        in_range_df.stated_salary - in_range_df.prediction
    ).abs().mean() < 0.75 * baseline_mae


def test_edge_case_postings_get_one_prediction_without_label_leakage(
    spark, awkward_dir, tmp_path, any_size
):
    prepared = load_table(spark, awkward_dir, "prepared_jobs")
    postings = load_table(spark, awkward_dir, "postings")
    scored = scoring.train_and_score(prepared, postings, str(tmp_path))
    predictions = to_sorted_tuples(scored.select("job_id", "prediction"))
    assert len(predictions) == postings.select("job_id").distinct().count()
    assert all(math.isfinite(prediction) for _, prediction in predictions)

    perturbed = postings.withColumn(SALARY, lit(1.0))
    rescored = scoring.score_postings(
        perturbed, str(tmp_path / "estimator"), str(tmp_path)
    )
    assert to_sorted_tuples(rescored.select("job_id", "prediction")) == predictions


@pytest.mark.parametrize(
    "query",
    [
        queries.postings_to_salary_model,
        queries.compare_salary_models,
        queries.score_new_postings,
        stream_score_postings,
    ],
)
def test_in_memory_and_distributed_solver_predictions_match(spark, small_dir, query):
    in_memory = np.sort(query(spark, small_dir).toPandas().prediction)
    with configured(spark, {settings.SOLVER_BYTES.key: "0"}):
        distributed = np.sort(query(spark, small_dir).toPandas().prediction)
    np.testing.assert_allclose(distributed, in_memory, rtol=1e-6)


def test_training_from_csv_matches_dense_fit_on_standardized_features(
    spark, prepared, tmp_path
):
    lines_df = read_lines(spark, write_prepared(prepared, str(tmp_path)))
    result = to_indexed_pandas(training.train_on_vectors(lines_df, str(tmp_path)))
    is_training = (result.split == "train").to_numpy()
    feature_cols = list(SALARY_DESIGN.features)
    expected_rows = to_sorted_tuples(
        filter_usable_rows(prepared).select(SALARY, *feature_cols)
    )
    assert sorted(result[["label", *feature_cols]].itertuples(index=False)) == sorted(
        expected_rows
    )

    def one_hot_encode(column):
        counts = result[column][is_training].astype(str).value_counts().sort_index()
        encoded_categories = counts.sort_values(ascending=False, kind="stable").index[
            :-1
        ]
        return (
            result[[column]].to_numpy() == encoded_categories.astype(float).to_numpy()
        )

    unscaled = np.column_stack(
        [*map(one_hot_encode, feature_cols[:3]), result[feature_cols[3:]]]
    )
    scaled = (unscaled - unscaled[is_training].mean(axis=0)) / unscaled[
        is_training
    ].std(axis=0)
    x_train = scaled[is_training]
    y_train = result.label[is_training]
    normal_matrix = x_train.T @ x_train / len(x_train) + 0.05 * np.eye(
        unscaled.shape[1]
    )
    expected = y_train.mean() + scaled @ np.linalg.solve(
        normal_matrix, x_train.T @ y_train / len(x_train)
    )
    np.testing.assert_allclose(result.prediction, expected, rtol=1e-6)

    test_df = result[~is_training]
    np.testing.assert_allclose(
        result.test_r2, dense.r_squared(test_df.label, test_df.prediction)
    )
    assert result.test_r2.min() > 0.4
    assert (
        f"| rows_loaded | {prepared.count()} |" in (tmp_path / "model.md").read_text()
    )


def test_malformed_csv_input_yields_finite_predictions(spark, awkward_dir):
    result = queries.csv_to_salary_model(spark, awkward_dir).toPandas()
    assert len(result) > 100 and np.isfinite(result.prediction).all()


def test_prediction_intervals_cover_80_percent_and_beat_global_baseline(
    spark, prepared, tmp_path
):
    result = to_indexed_pandas(ranges.estimate_ranges(prepared, str(tmp_path)))
    test_df = result[result.split == "test"]

    def compute_interval_score(lower, upper):
        return (
            upper
            - lower
            + 10 * (test_df.label - test_df.label.clip(lower, upper)).abs()
        ).mean()

    coverage = test_df.label.between(test_df.salary_low, test_df.salary_high).mean()
    assert coverage == pytest.approx(0.8, abs=0.05)
    baseline_interval = result.label[result.split == "train"].quantile([0.1, 0.9])
    assert compute_interval_score(
        test_df.salary_low, test_df.salary_high
    ) < 0.8 * compute_interval_score(*baseline_interval)
    assert (result.salary_low < result.salary_high).all()
    assert (
        f"| {len(test_df)} | {round(coverage, 4)} |"
        in (tmp_path / "salary_ranges.md").read_text()
    )

    scale = when(assign_split("row_id") == "test", -9).otherwise(1)
    perturbed = prepared.withColumn(SALARY, col(SALARY) * scale)
    perturbed_result = to_indexed_pandas(
        ranges.estimate_ranges(perturbed, str(tmp_path))
    )
    np.testing.assert_allclose(perturbed_result.salary_high, result.salary_high)
