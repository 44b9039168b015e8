"""Quality selection by ordinal regression on graded texts."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wrenchworks.llm.terms import descend, labelled_features, score, text_features


class OrdinalModel:
    """Cumulative-link model: P(grade <= k) = logistic(thresholds[k] - score), one score for all grades."""

    def __init__(self, weights: np.ndarray, thresholds: np.ndarray):
        self.weights, self.thresholds = weights, thresholds

    @classmethod
    def fit(cls, texts: list[np.ndarray], grades: np.ndarray, n_grades: int) -> OrdinalModel:
        """Maximum likelihood, with the thresholds kept in order."""
        below = np.clip([(grades <= k).mean() if len(grades) else 0.5 for k in range(n_grades - 1)], 0.01, 0.99)
        thresholds, seen = np.log(below / (1 - below)), np.full(n_grades - 1, 1e-6)

        def gradient(some: np.ndarray, scores: np.ndarray) -> np.ndarray:
            nonlocal seen
            at, grade = np.arange(len(some)), grades[some]
            upto = np.pad(logistic(thresholds - scores), ((0, 0), (1, 1)), constant_values=((0, 0), (0, 1)))
            low, high = upto[at, grade], upto[at, grade + 1]
            likely = np.maximum(high - low, 1e-9)
            slope = np.zeros_like(upto)
            slope[at, grade + 1] -= high * (1 - high) / likely
            slope[at, grade] += low * (1 - low) / likely
            step = slope[:, 1:-1].mean(axis=0)
            seen += step**2
            thresholds[:] = in_order(thresholds - 0.05 * step / np.sqrt(seen))
            return (1 - high - low)[:, None]

        return cls(descend(texts, grades, 1, gradient), thresholds)

    def at_least(self, features: np.ndarray) -> np.ndarray:
        """P(grade >= k) for k = 1, 2, ... of one text."""
        return 1 - logistic(self.thresholds - score(self.weights, features))


def in_order(values: np.ndarray) -> np.ndarray:
    """The nearest ascending values: runs that descend are replaced by their mean."""
    runs: list[tuple[float, int]] = []
    for value in values:
        runs.append((value, 1))
        while len(runs) > 1 and runs[-2][0] > runs[-1][0]:
            (a, n), (b, m) = runs[-2:]
            runs[-2:] = [((a * n + b * m) / (n + m), n + m)]
    return np.repeat([v for v, _ in runs], [n for _, n in runs])


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def grade_documents(
    docs: DataFrame, ratings: DataFrame, id_col: str, text_col: str, grade_col: str, rated_rows: int = 16_000
) -> DataFrame:
    """Predict every document's grade from rated ones.

    ``ratings`` holds ``id_col`` and ``grade_col``, a grade from 0 (worst) up.
    The model is fitted on at most ``rated_rows`` of them. Returns the columns
    of ``docs`` with ``expected_grade`` and ``tail_probability``, the chance of
    the best grade. A null text counts as empty and is graded by its features
    like any other; without ratings every text gets the same grade.
    """
    top = max(1, ratings.agg(F.max(grade_col)).first()[0] or 1)
    texts, grades = labelled_features(docs, ratings, id_col, text_col, grade_col, rated_rows)
    model = OrdinalModel.fit(texts, grades, top + 1)

    @F.pandas_udf("array<double>")
    def chances(text: pd.Series) -> pd.Series:
        return text.map(lambda t: model.at_least(text_features(t)))

    return (
        docs.withColumn("_chances", chances(F.col(text_col)))
        .withColumn("expected_grade", F.aggregate("_chances", F.lit(0.0), lambda a, b: a + b))
        .withColumn("tail_probability", F.element_at("_chances", -1))
        .drop("_chances")
    )
