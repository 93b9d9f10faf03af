"""Ridge models over categorical features, trained on aggregated counts rather than raw rows.

Each category of each feature has its own coefficient. Spark aggregates the normal equations, whose
size depends only on the number of categories, and Newton's method solves them to convergence.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    create_map,
    exp,
    explode,
    get,
    inline,
    lit,
    struct,
    zeroifnull,
)

from tallyhouse.functions.columns import numeric_array_literal
from tallyhouse.operators.joins import join_null_safe
from tallyhouse.workspace import checkpoint, materialize_and_aggregate

# The normal equations are dense, so more categories than this require a different solver.
MAX_VALUES = 20_000

# Newton's error is about the square of its last step. Far from the optimum it may overshoot.
_TOLERANCE, _LONGEST_STEP = 1e-4, 2.0
_GIVE_UP_AFTER = 100
# Keeps the log-odds finite when all labels are identical.
_INTERCEPT_SHRINKAGE = 1e-3


class NotConvergedError(RuntimeError):
    """Raised when Newton's method fails to converge."""


@dataclass(frozen=True)
class LinearModel:
    """Coefficients (``effects``, intercept first) and per-feature category indices (``places``)."""

    places: dict[str, dict[str | None, int]]
    effects: np.ndarray

    def with_score(self, rows: DataFrame, name: str = "score") -> DataFrame:
        """Score each row as the intercept plus its coefficients. Unseen categories contribute 0."""
        indexed = _with_feature_indices(rows, self.places)
        return indexed.select(
            *rows.columns, _linear_predictor(self.places, self.effects).alias(name)
        )


def fit_linear_model(
    df: DataFrame, features: Sequence[str], *, shrinkage: float, logistic: bool = False
) -> LinearModel:
    """Fit least squares or, if ``logistic`` is set, logistic regression on labels in [0, 1].

    ``df`` has one row per feature combination, with its mean ``label`` and a ``weight``, so the
    cost per iteration is independent of the raw row count. ``shrinkage`` pulls the coefficients of
    rare categories towards zero and matters less as the data grows. Empty input gives a score of 0.
    """
    sums = F.sum("weight").alias("rows"), F.sum(col("weight") * col("label")).alias(
        "labels"
    )
    df, totals = materialize_and_aggregate(df, struct(*sums), checkpoint)
    pairs = create_map(
        *(x for name in features for x in (lit(name), _cast_to_string(name)))
    )
    categories = df.select(explode(pairs)).distinct().limit(MAX_VALUES + 1).collect()
    if len(categories) > MAX_VALUES:
        raise ValueError(f"The features have more than {MAX_VALUES} values.")
    indices = {name: {} for name in features}
    for index, (name, value) in enumerate(categories, 1):
        indices[name][value] = index
    coefficients = np.zeros(len(categories) + 1)
    if not categories:
        return LinearModel(indices, coefficients)

    evaluate = _build_normal_equations(
        _with_feature_indices(df, indices), features, logistic
    )
    penalties = np.r_[
        _INTERCEPT_SHRINKAGE * logistic, np.full(len(categories), shrinkage)
    ]
    if logistic:
        coefficients[0] = np.log(
            (totals["labels"] + 1) / (totals["rows"] - totals["labels"] + 1)
        )
    for _ in range(_GIVE_UP_AFTER):
        hessian, gradient = evaluate(coefficients)
        step = np.linalg.solve(
            hessian + np.diag(penalties), gradient - penalties * coefficients
        )
        # Least squares is solved exactly in a single Newton step.
        if not logistic or np.abs(step).max() < _TOLERANCE:
            return LinearModel(indices, coefficients + step)
        coefficients = coefficients + step * min(1, _LONGEST_STEP / np.abs(step).max())
    raise NotConvergedError(f"The effects still move after {_GIVE_UP_AFTER} steps.")


def _build_normal_equations(
    df: DataFrame, features: Sequence[str], logistic: bool
) -> Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """Return a function from coefficients to the log-likelihood's negative Hessian and gradient."""
    terms = [lit(0), *(col(_index_column_name(name)) for name in features)]
    index_pairs = (
        struct(row.alias("row"), column.alias("column"))
        for row, column in combinations_with_replacement(terms, 2)
    )
    fitted = 1 / (1 + exp(-col("score"))) if logistic else col("score")
    summands = (
        (col("weight") * (fitted * (1 - fitted) if logistic else 1.0)).alias(
            "variance"
        ),
        (col("weight") * (col("label") - fitted)).alias("residual"),
        inline(F.array(*index_pairs)),
    )
    df = checkpoint(df)

    def evaluate(coefficients: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        scored = df.withColumn("score", _linear_predictor(features, coefficients))
        sums = (
            scored.select(*summands)
            .groupBy("row", "column")
            .sum("variance", "residual")
        )
        rows, columns, variances, residuals = (
            array.to_numpy() for array in sums.toArrow().columns
        )
        hessian = np.zeros((len(coefficients), len(coefficients)))
        hessian[rows, columns] = hessian[columns, rows] = variances
        return hessian, np.bincount(
            rows, residuals * (rows == columns), len(coefficients)
        )

    return evaluate


def _with_feature_indices(
    rows: DataFrame, indices: dict[str, dict[str | None, int]]
) -> DataFrame:
    for name, category_indices in indices.items():
        lookup_columns = {
            "_value": pa.array(category_indices, pa.string()),
            _index_column_name(name): pa.array(category_indices.values(), pa.int32()),
        }
        lookup = broadcast(rows.sparkSession.createDataFrame(pa.table(lookup_columns)))
        rows = join_null_safe(
            rows.withColumn("_value", _cast_to_string(name)), lookup, ["_value"], "left"
        )
    return rows.drop("_value")


def _linear_predictor(features: Sequence[str], coefficients: np.ndarray) -> Column:
    coefficient_array = numeric_array_literal(coefficients.tolist(), "double")
    terms = (
        zeroifnull(get(coefficient_array, _index_column_name(name)))
        for name in features
    )
    return sum(terms, lit(float(coefficients[0])))


def _cast_to_string(feature: str) -> Column:
    return col(feature).cast("string")


def _index_column_name(feature: str) -> str:
    return f"_place_of_{feature}"
