"""Holdout splitting, training set sampling and fitting of small models."""

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, coalesce, col, crc32, lit, xxhash64

from inventmap.llm.documents import select_id_and_text

FOLDS = 5

_LBFGS_HISTORY_SIZE = 20
_MAX_ITERATIONS = 5000


def is_held_out(doc_id: Column, folds: int = FOLDS, fold: int = 0) -> Column:
    """Return whether a document is in the holdout fold. Documents with a null id are never held out."""
    return coalesce(
        crc32(doc_id.cast("string").cast("binary")) % folds == fold, lit(False)
    )


def sample_training_examples(
    documents: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for up to ``max_examples`` labelled documents outside the holdout.

    Documents are sampled by id hash. Labels other than 0 and 1 are ignored, as are ids labelled with both.
    If several texts share an id, the lexicographically smallest is used.
    """
    typed = labels.select(
        col("doc_id").cast("long").alias("doc_id"),
        col(label_col).cast("int").alias("label"),
    )
    eligible = typed.filter(
        col("doc_id").isNotNull()
        & col("label").isin(0, 1)
        & ~is_held_out(col("doc_id"))
    )
    consistent = (
        eligible.groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .filter(col("label").isin(0, 1))
    )
    sampled = consistent.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    examples = select_id_and_text(documents).join(broadcast(sampled), "doc_id")
    return examples.groupBy("doc_id", col("label").cast("int").alias("label")).agg(
        F.min("text").alias("text")
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    tolerance: float = 1e-8,
) -> np.ndarray:
    """Minimize a smooth convex function with L-BFGS (Nocedal, 1980). ``objective`` returns its value and gradient."""
    x = x0.astype(float)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    value, gradient = objective(x)
    for _ in range(_MAX_ITERATIONS):
        step = -_apply_inverse_hessian(gradient, history)
        while True:
            expected_decrease = -gradient @ step
            if expected_decrease <= tolerance * max(abs(value), 1):
                return x
            new_value, new_gradient = objective(x + step)
            if new_value <= value - 1e-4 * expected_decrease:
                break
            step /= 2
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        x = x + step
        value = new_value
        gradient = new_gradient
    raise ArithmeticError(f"The fit has not settled after {_MAX_ITERATIONS} steps")


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
    return direction


def fit_logistic(
    features: np.ndarray,
    positives: np.ndarray,
    negatives: np.ndarray,
    prior: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Fit logistic regression coefficients to per-row label counts, with an L2 ``penalty`` centred on ``prior``."""

    def objective(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = features @ coefficients
        delta = coefficients - prior
        loss = positives @ np.logaddexp(0, -log_odds) + negatives @ np.logaddexp(
            0, log_odds
        )
        residuals = (positives + negatives) * sigmoid(log_odds) - positives
        return (
            loss + penalty / 2 * delta @ delta,
            features.T @ residuals + penalty * delta,
        )

    return minimize(objective, prior, tolerance=1e-12)
