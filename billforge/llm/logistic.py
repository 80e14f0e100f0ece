"""Logistic regression on a small sample of labelled rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Labelled rows that a model is fitted on, chosen by the hash of their key.
MOST_LABELLED = 20_000


def labelled_sample(documents: DataFrame, labels: DataFrame, key: str, label: str, text: str,
                    most: int = MOST_LABELLED) -> DataFrame:
    """(key, text, label) of at most ``most`` labelled documents.  Rows without
    key or label are left out; of repeated labels for a key the highest holds.

    The chosen keys are few enough to be sent to all tasks, so no text is moved
    that is not in the sample."""
    chosen = (labels.where(F.col(key).isNotNull() & F.col(label).isNotNull())
              .groupBy(key).agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64(key), key).limit(most))
    return documents.select(key, text).join(F.broadcast(chosen), key).select(F.col(key).alias("key"), F.col(text).alias("text"), "label")


def fit(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Coefficients by Newton's method, the last one for the constant.  With no
    rows all are 0; with one class the penalty keeps them finite."""
    x = np.column_stack([x, np.ones(len(x))])
    beta = np.zeros(x.shape[1])
    ridge = penalty * np.eye(len(beta))
    ridge[-1, -1] = 1e-3
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ beta)
        beta += step
        if np.abs(step).max() < 1e-6:
            break
    return beta


def predict(x: np.ndarray, beta: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(np.column_stack([x, np.ones(len(x))]) @ beta, -30, 30)))
