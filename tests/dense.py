"""Dense-matrix reference implementations for validating the distributed models."""

import numpy as np
import pandas as pd

from wagelens.modeling.design import Design
from wagelens.plans.features.inputs import SALARY_DESIGN


def load_model_input(data_dir: str) -> pd.DataFrame:
    """Load the prepared jobs used for model training, indexed and sorted by ``row_id``."""
    jobs = (
        pd.read_parquet(f"{data_dir}/prepared_jobs.parquet")
        .set_index("row_id")
        .sort_index()
    )
    original_salary_jobs = jobs[jobs.salary_source == "Original"]
    return original_salary_jobs.dropna(
        subset=[SALARY_DESIGN.label, *SALARY_DESIGN.features]
    )


def build_design_matrix(df: pd.DataFrame, design: Design) -> np.ndarray:
    """Build a matrix of the intercept, one-hot encoded categories and numeric features."""
    indicators = [pd.get_dummies(df[name]) for name in design.categories]
    columns = [np.ones(len(df)), *indicators, df[list(design.numbers)]]
    return np.column_stack(columns).astype(float)


def predict_ridge(
    df: pd.DataFrame,
    design: Design,
    penalty: float = 0.0,
    train_mask: pd.Series | None = None,
) -> np.ndarray:
    """Fit a ridge regression on the ``train_mask`` rows (default: all) and predict every row."""
    matrix = build_design_matrix(df, design)
    labels = df[design.label].to_numpy()
    is_train = np.ones(len(df), bool) if train_mask is None else train_mask.to_numpy()
    penalty_rows = np.sqrt(penalty) * np.eye(matrix.shape[1])[1:]
    targets = np.r_[labels[is_train], np.zeros(len(penalty_rows))]
    return (
        matrix
        @ np.linalg.lstsq(np.vstack([matrix[is_train], penalty_rows]), targets)[0]
    )


def fit_centred_effects(
    df: pd.DataFrame, design: Design, penalty: float
) -> dict[tuple, float]:
    """Fit ridge effects by ``(category, code)``, constrained to zero weighted mean per category."""
    keys = [
        (name, code) for name in design.categories for code in sorted(df[name].unique())
    ]
    matrix = build_design_matrix(df, design)[:, 1:]
    membership = np.array(
        [[key[0] == name for key in keys] for name in design.categories]
    )
    basis = np.linalg.svd(membership * matrix.sum(axis=0))[2][len(membership) :].T
    reduced = matrix @ basis
    labels = df[design.label].to_numpy()
    normal_matrix = reduced.T @ reduced + penalty * np.eye(basis.shape[1])
    effects = basis @ np.linalg.solve(
        normal_matrix, reduced.T @ (labels - labels.mean())
    )
    return dict(zip(keys, effects, strict=True))


def rmse(labels: pd.Series, predictions: pd.Series | np.ndarray) -> float:
    """Return the root mean squared error."""
    return float(np.sqrt(np.mean((labels - predictions) ** 2)))


def r_squared(labels: pd.Series, predictions: pd.Series | np.ndarray) -> float:
    """Return the coefficient of determination (fraction of variance explained)."""
    return 1 - rmse(labels, predictions) ** 2 / labels.var(ddof=0)
