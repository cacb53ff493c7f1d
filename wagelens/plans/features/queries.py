"""Named queries that build feature vectors."""

from pyspark.sql import DataFrame, SparkSession

from wagelens.functions.postings import SALARY, has_observed_salary, is_original_salary
from wagelens.functions.sampling import assign_split
from wagelens.modeling.vectors import FEATURES, RAW_FEATURES
from wagelens.plans.features import building
from wagelens.plans.features.inputs import filter_usable_rows
from wagelens.sources.storage import new_run_folder
from wagelens.sources.tables import load_table

_ACTIVE_SLOT_COLUMNS = ("state_scaled", "work_type_scaled", "title_scaled")


def _load_prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "prepared_jobs")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign jobs with an observed salary to a reproducible random 80/20 train/test split."""
    observed = _load_prepared(spark, data_dir).filter(is_original_salary())
    return observed.select(
        "row_id", "state", SALARY, assign_split("row_id").alias("split")
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the state, work type and title codes, dropping the last category."""
    encoded = building.write_one_hot(
        _load_prepared(spark, data_dir), new_run_folder(spark, "one-hot")
    )
    return encoded.drop("state_vector", "work_type_vector", "title_vector")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the one-hot vectors, level code and remote flag into one feature vector per job."""
    return building.assemble(_load_prepared(spark, data_dir)).drop(RAW_FEATURES)


def feature_scaling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation used to standardize each feature."""
    return building.compute_scaling_statistics(_load_prepared(spark, data_dir))


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centre and scale the feature vector of every job with an observed salary."""
    scaled = building.write_scaled(
        _load_prepared(spark, data_dir), new_run_folder(spark, "scaled")
    )
    return scaled.drop("label", FEATURES, *_ACTIVE_SLOT_COLUMNS)


def build_salary_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the observed jobs and build standardized vectors, fitting on the training set only."""
    output = new_run_folder(spark, "features")
    features = building.write_training_features(_load_prepared(spark, data_dir), output)
    return features.drop(FEATURES, "first_scaled", "max_scaled", *_ACTIVE_SLOT_COLUMNS)


def apply_saved_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the feature model on observed jobs, then reload it to transform the rest."""
    prepared = _load_prepared(spark, data_dir)
    output = new_run_folder(spark, "saved-features")
    building.fit_features(prepared, output)
    has_training_rows = not filter_usable_rows(prepared).isEmpty()
    unlabelled = prepared.filter(
        ~has_observed_salary().eqNullSafe(True) & has_training_rows
    )
    return building.apply_features(unlabelled, output).drop(
        FEATURES, "first_scaled", "max_scaled"
    )
