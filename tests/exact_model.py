"""Dense NumPy reference implementation of the loan default model, used to verify the Spark jobs."""

import numpy as np
import pandas as pd

from creditloom.schemas import NUMERIC_FEATURES


def build_design_matrix(
    loans: pd.DataFrame, train: pd.DataFrame, category_source: pd.DataFrame
) -> pd.DataFrame:
    """Impute, one-hot encode and standardise ``loans`` using statistics from ``train``."""
    medians = (
        train[list(NUMERIC_FEATURES)].dropna(axis=1, how="all").astype(float).median()
    )

    def impute_and_encode(df: pd.DataFrame) -> pd.DataFrame:
        levels = sorted(category_source.purpose.dropna().unique())[1:]
        dummies = {f"purpose_{level}": (df.purpose == level) * 1.0 for level in levels}
        return df[medians.index].astype(float).fillna(medians).assign(**dummies)

    x_train = impute_and_encode(train)
    has_variance = x_train.nunique() > 1
    center = x_train.mean().where(has_variance, x_train.max())
    scale = x_train.std(ddof=0).where(has_variance, 1.0)
    return (impute_and_encode(loans) - center) / scale


def fit(x: pd.DataFrame, label: pd.Series, c: float = 1.0) -> pd.Series:
    """Fit logistic regression weights by minimising ``objective`` with damped Newton steps."""
    x_with_intercept = x.assign(intercept=1.0)
    y = label.to_numpy()
    design = x_with_intercept.to_numpy()
    penalty = np.append(np.full(x.shape[1], 1 / c), 0)
    w = np.zeros(design.shape[1])
    for _ in range(200):
        p = _sigmoid(design @ w)
        hessian = (design.T * p * (1 - p)) @ design + np.diag(penalty)
        step = np.linalg.solve(hessian, design.T @ (p - y) + penalty * w)
        w -= step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-11:
            return pd.Series(w, x_with_intercept.columns)
    raise AssertionError("the exact fit did not converge")


def predict(x: pd.DataFrame, weights: pd.Series) -> pd.Series:
    """Return the predicted probability of default for each row."""
    return _sigmoid(x.assign(intercept=1.0) @ weights)


def objective(x: pd.DataFrame, label: pd.Series, weights: pd.Series) -> float:
    """Return the total log loss plus half the sum of squared weights, excluding the intercept."""
    logit = x.assign(intercept=1.0) @ weights
    loss = np.logaddexp(0, logit) - label * logit
    return loss.sum() + (weights.drop("intercept") ** 2).sum() / 2


def train_and_score(
    train: pd.DataFrame,
    test: pd.DataFrame,
    category_source: pd.DataFrame,
    c: float = 1.0,
) -> pd.Series:
    """Fit the preprocessing and the model on ``train``, then score ``test``."""
    weights = fit(
        build_design_matrix(train, train, category_source), train.is_default, c
    )
    return predict(build_design_matrix(test, train, category_source), weights)


def pairwise_auc(label: pd.Series, score: pd.Series) -> float:
    """Compute the exact AUC by comparing every defaulted loan with every non-defaulted loan."""
    pos_scores = score[label == 1].to_numpy()[:, None]
    neg_scores = score[label == 0].to_numpy()
    return (np.mean(pos_scores > neg_scores) + np.mean(pos_scores >= neg_scores)) / 2


def _sigmoid(logit):
    return np.exp(-np.logaddexp(0, -logit))
