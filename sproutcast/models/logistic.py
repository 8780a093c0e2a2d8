"""L2-regularised logistic regression on categorical features, using the same solver at every data size.

Each training example has a 0/1 ``label``, a ``weight``, and ``indices``, the active one-hot index of each
categorical feature. The fit minimises the weighted sum of log losses plus half the squared L2 norm of the
coefficients; the intercept is not penalised.

Wards are nested within counties and each feature's indicators sum to one, so many coefficients are identified
only by the penalty. MLlib's L-BFGS needs about a thousand scans to get those to five digits. This module uses
Newton's method with conjugate gradients, where each Hessian-vector product is one aggregation over the examples.
A sparse, bounded-size Hessian approximation is the preconditioner: it affects the scans per step, not the step itself.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sproutcast.runtime.scratch import checkpoint
from sproutcast.runtime.shipping import ship_library

MAX_ITERATIONS = 3000

# Newton's method converges quadratically, so a final step this small gives about ten correct digits.
LAST_STEP = 1e-5

# The preconditioner keeps the Hessian entries of this many indicator pairs, largest first (32 MB).
SKETCHED_PAIRS = 1_000_000

Vector = np.ndarray
LinearMap = Callable[[Vector], Vector]


class LogisticFit(NamedTuple):
    coefficients: Vector
    intercept: float
    converged: bool


class _Terms(NamedTuple):
    """Per-example active indices (intercept last), loss, and first and second derivatives at a given solution."""

    indices: np.ndarray
    loss: Vector
    slope: Vector
    curvature: Vector

    @classmethod
    def of(cls, batch: pa.RecordBatch, solution: Vector) -> "_Terms":
        indices = (
            batch["indices"]
            .flatten()
            .to_numpy()
            .astype(np.int64)
            .reshape(len(batch), -1)
        )
        label = batch["label"].to_numpy()
        weight = batch["weight"].to_numpy()
        log_odds = solution[indices].sum(axis=1)
        log_normalizer = np.logaddexp(0, log_odds)
        p = np.exp(log_odds - log_normalizer)
        return cls(
            indices,
            weight * (log_normalizer - label * log_odds),
            weight * (p - label),
            weight * p * (1 - p),
        )


def _sum_by_key(keys: np.ndarray, **value_cols: Vector) -> pa.RecordBatch:
    """Sum each value column by key. An example contributes to every key in its row of ``keys``."""
    unique_keys, inverse_indices = np.unique(keys.ravel(), return_inverse=True)
    sums = {
        name: np.bincount(inverse_indices, np.repeat(values, keys.shape[1]))
        for name, values in value_cols.items()
    }
    return pa.record_batch({"key": unique_keys} | sums)


def _sum_by_indicator_pair(batch: pa.RecordBatch, solution: Vector) -> pa.RecordBatch:
    """Sum the loss terms per pair of co-occurring indicators. Pairs with the intercept give per-indicator totals."""
    indices, loss, gradient, curvature = _Terms.of(batch, solution)
    rows, columns = (
        np.append(positions, -1) for positions in np.triu_indices(indices.shape[1], 1)
    )
    return _sum_by_key(
        indices[:, rows] * len(solution) + indices[:, columns],
        loss=loss,
        slope=gradient,
        curvature=curvature,
    )


def _hessian_vector_product(
    batch: pa.RecordBatch, solution: Vector, direction: Vector
) -> pa.RecordBatch:
    terms = _Terms.of(batch, solution)
    return _sum_by_key(
        terms.indices, product=terms.curvature * direction[terms.indices].sum(axis=1)
    )


@dataclass
class _Objective:
    """The regularised loss over the examples, with a counter of data scans."""

    examples: DataFrame
    penalty: Vector
    scans: int = 0

    def around(self, solution: Vector) -> tuple[float, Vector, LinearMap]:
        """Return the loss, gradient and preconditioner (approximate inverse Hessian) at ``solution``."""
        size = len(solution)
        totals = self._scan(
            _sum_by_indicator_pair, ["loss", "slope", "curvature"], solution
        )
        sorted_pairs = totals.orderBy(
            F.col("key") % size != size - 1, F.desc("curvature"), "key"
        )
        key, loss, pair_gradient, curvature = map(
            np.asarray, sorted_pairs.limit(size + SKETCHED_PAIRS).toArrow().columns
        )
        row, column = np.divmod(key, size)
        has_intercept = column == size - 1
        off_diagonal = row != column
        diagonal = np.bincount(row[has_intercept], curvature[has_intercept], size)
        total_loss = loss[~off_diagonal].sum() + self.penalty @ solution**2 / 2
        gradient = (
            np.bincount(row[has_intercept], pair_gradient[has_intercept], size)
            + self.penalty * solution
        )
        return (
            total_loss,
            gradient,
            self._rough_inverse(
                diagonal,
                row[off_diagonal],
                column[off_diagonal],
                curvature[off_diagonal],
            ),
        )

    def curvature_times(self, solution: Vector, direction: Vector) -> Vector:
        key, product = map(
            np.asarray,
            self._scan(_hessian_vector_product, ["product"], solution, direction)
            .toArrow()
            .columns,
        )
        return np.bincount(key, product, len(solution)) + self.penalty * direction

    def _rough_inverse(
        self, diagonal: Vector, row: np.ndarray, column: np.ndarray, curvature: Vector
    ) -> LinearMap:
        rows = np.append(row, column)
        columns = np.append(column, row)
        weights = np.tile(curvature, 2)

        def off_diagonal_matvec(vector: Vector) -> Vector:
            return np.bincount(rows, weights * vector[columns], len(vector))

        # Add the dropped off-diagonal entries to the diagonal to keep the approximation positive definite.
        n_active = round(diagonal.sum() / diagonal[-1])
        diagonal = (
            n_active * diagonal
            - off_diagonal_matvec(np.ones(len(diagonal)))
            + self.penalty
        )
        return partial(
            _solve_conjugate_gradient,
            lambda v: off_diagonal_matvec(v) + diagonal * v,
            lambda v: v / diagonal,
            1e-9,
            MAX_ITERATIONS,
        )

    def _scan(
        self,
        totals: Callable[..., pa.RecordBatch],
        value_cols: list[str],
        *vectors: Vector,
    ) -> DataFrame:
        self.scans += 1
        broadcast_vectors = self.examples.sparkSession.sparkContext.broadcast(vectors)

        def aggregate_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (totals(batch, *broadcast_vectors.value) for batch in batches)

        partial_sums = self.examples.mapInArrow(
            aggregate_batches,
            ", ".join(["key long", *(f"{name} double" for name in value_cols)]),
        )
        return partial_sums.groupBy("key").agg(
            *(F.sum(name).alias(name) for name in value_cols)
        )


def _solve_conjugate_gradient(
    times: LinearMap,
    rough_inverse: LinearMap,
    tolerance: float,
    most_products: int,
    target: Vector,
) -> Vector:
    """Solve ``times(x) = target`` by conjugate gradients, with ``rough_inverse`` as the preconditioner."""
    solution = np.zeros(len(target))
    residual = target
    direction = rough_inverse(target)
    error = residual @ direction
    threshold = tolerance**2 * error
    for _ in range(most_products):
        if error <= threshold:
            break
        product = times(direction)
        step_size = error / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        preconditioned_residual = rough_inverse(residual)
        error, previous_error = residual @ preconditioned_residual, error
        direction = preconditioned_residual + error / previous_error * direction
    return solution


def fit_logistic(
    examples: DataFrame, n_features: int, max_iterations: int = MAX_ITERATIONS
) -> LogisticFit:
    """Fit ``n_features`` coefficients in at most ``max_iterations`` scans, halving any step that increases the loss."""
    ship_library(examples.sparkSession)
    # The intercept is the last coefficient, modelled as an indicator that is active in every example.
    examples = checkpoint(
        examples.withColumn("indices", F.array_append("indices", n_features))
    )
    objective = _Objective(examples, penalty=np.append(np.ones(n_features), 0))
    solution = np.zeros(n_features + 1)
    step = np.zeros(n_features + 1)
    best_loss = np.inf
    converged = False
    while objective.scans < max_iterations and not converged:
        loss, gradient, preconditioner = objective.around(solution - step)
        if loss > best_loss * (1 + 1e-12):
            step = step / 2
        else:
            solution = solution - step
            best_loss = loss
            remaining_scans = max_iterations - objective.scans
            step = _solve_conjugate_gradient(
                partial(objective.curvature_times, solution),
                preconditioner,
                1e-5,
                remaining_scans,
                gradient,
            )
        converged = objective.scans < max_iterations and bool(
            np.abs(step).max() < LAST_STEP
        )
    solution = solution - step
    return LogisticFit(solution[:-1], float(solution[-1]), converged)
