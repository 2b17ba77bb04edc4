"""Least squares solvers that aggregate cross products in Spark."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    greatest,
    inline,
    lit,
    struct,
)

from sirenway.kernels.sparse import normal_products
from sirenway.storage.scratch import Scratch

# Block conjugate gradient settings: search directions per pass over the data, and the residual tolerance.
DIRECTIONS_PER_PASS = 48
TOLERANCE = 1e-11


@dataclass(frozen=True)
class LeastSquaresFit:
    """A least squares solution. The columns of `undetermined` are null space vectors of the design matrix."""

    terms: list[str]
    coefficients: np.ndarray
    undetermined: np.ndarray

    def estimate(self, term: str, relative_to: str | None = None) -> float | None:
        """Return a term's coefficient or its contrast with `relative_to`, or None if it is not identifiable."""
        names = [term] if relative_to is None else [term, relative_to]
        if not all(name in self._places for name in names):
            return None
        indices = [self._places[name] for name in names]
        contrast = np.array([1.0, -1.0][: len(names)])
        is_unidentifiable = np.abs(contrast @ self.undetermined[indices]).sum() > 1e-6
        return (
            None if is_unidentifiable else float(contrast @ self.coefficients[indices])
        )

    @cached_property
    def _places(self) -> dict[str, int]:
        return {term: index for index, term in enumerate(self.terms)}


@dataclass(frozen=True)
class OLSFit(LeastSquaresFit):
    inverse: np.ndarray
    residual_squares: float
    observations: int

    def std_error(self, term: str) -> float | None:
        """Return the classical standard error of a coefficient."""
        degrees_of_freedom = self.observations - len(self.terms)
        if degrees_of_freedom <= 0 or self.undetermined.size:
            return None
        index = self._places[term]
        return float(
            np.sqrt(
                self.residual_squares / degrees_of_freedom * self.inverse[index, index]
            )
        )


def fit_ols(df: DataFrame, terms: Mapping[str, Column], target: Column) -> OLSFit:
    """Regress the target on an 'intercept' and the numeric terms in a single pass."""
    columns = [lit(1), *terms.values(), target]
    values_df = df.select(
        *[
            column.cast("double").alias(f"v{index}")
            for index, column in enumerate(columns)
        ]
    )
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    gram = np.zeros((len(columns), len(columns)))
    for (i, j), product in zip(
        pairs, values_df.selectExpr(*[f"sum(v{i} * v{j})" for i, j in pairs]).first()
    ):
        gram[i, j] = gram[j, i] = product or 0.0
    return _solve_normal_equations(
        ["intercept", *terms], gram, np.diag(gram), int(gram[0, 0])
    )


def fit_fixed_effects(
    df: DataFrame,
    group_col: str,
    terms: Sequence[tuple[Column, Column]],
    target: Column,
) -> LeastSquaresFit:
    """Regress the target on the terms with one fixed effect per group, for any number of terms and groups.

    Each term is a (name, value) pair of columns, so a categorical feature is a single term named by its level.
    The solver is matrix-free: Spark computes products with the normal matrix, and only a fixed number of vectors
    with one entry per term are collected. To detect non-identifiable terms, the same system is also solved for
    random probe coefficients; any component that is not recovered lies in the null space.
    """
    with Scratch() as scratch:
        design = scratch.materialize(
            _build_sparse_design(df, group_col, terms, target, scratch)
        )
        names, moments, sum_squares = _term_totals(design)
        scale = np.sqrt(np.where(sum_squares > 0, sum_squares, 1.0))[:, None]

        def matmul(vectors: np.ndarray) -> np.ndarray:
            return _multiply(design, names, vectors / scale) / scale

        rhs = moments[:, None] / scale
        rhs_norm = max(np.linalg.norm(rhs), 1.0)
        probes = np.random.default_rng(0).normal(
            size=(len(names), DIRECTIONS_PER_PASS - 1)
        ) / np.sqrt(len(names) + 1)
        solution = _conjugate_gradients(
            matmul, np.hstack([rhs / rhs_norm, matmul(probes)])
        )
    null_vectors = probes - solution[:, 1:]
    null_vectors[np.abs(null_vectors).max(axis=1) < 1e-7] = 0
    return LeastSquaresFit(
        names.to_pylist(),
        rhs_norm * solution[:, 0] / scale[:, 0],
        _orthonormal_basis(null_vectors / scale * scale.max(initial=1), 1e-6),
    )


def _build_sparse_design(
    df: DataFrame,
    group_col: str,
    terms: Sequence[tuple[Column, Column]],
    target: Column,
    scratch: Scratch,
) -> DataFrame:
    """Build a sparse design matrix with `entries`, a cross-product `weight` and a target `total` per row.

    It has one row per distinct combination of terms, plus a negatively weighted row of sums per group. This
    absorbs the group effects exactly without estimating them (the Frisch-Waugh-Lovell theorem).
    """
    entries = array(
        *[
            struct(name.alias("term"), value.cast("double").alias("value"))
            for name, value in terms
        ]
    )
    cells = scratch.materialize(
        df.groupBy(group_col, entries.alias("entries")).agg(
            count("*").cast("double").alias("weight"), F.sum(target).alias("total")
        )
    )
    design_rows = cells.groupBy("entries").agg(
        F.sum("weight").alias("weight"), F.sum("total").alias("total")
    )
    # Exploding the entries repeats each cell once per term, so divide to avoid overcounting.
    per_term_sums = [
        (F.sum(name) / len(terms)).alias(name) for name in ("weight", "total")
    ]
    group_corrections = (
        cells.select(group_col, "weight", "total", inline("entries"))
        .groupBy(group_col, "term")
        .agg(F.sum(col("weight") * col("value")).alias("value"), *per_term_sums)
        .groupBy(group_col)
        .agg(
            collect_list(struct("term", "value")).alias("entries"),
            (-1 / F.sum("weight")).alias("weight"),
            (-F.sum("total") / F.sum("weight")).alias("total"),
        )
    )
    return design_rows.unionByName(group_corrections.drop(group_col))


def _term_totals(design: DataFrame) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the term names, their within-group cross products with the target, and their raw sums of squares."""
    value = col("value")
    totals = (
        design.select("weight", "total", inline("entries"))
        .groupBy("term")
        .agg(
            F.sum(col("total") * value).alias("moment"),
            F.sum(greatest("weight", lit(0.0)) * value * value).alias("squares"),
        )
        .toArrow()
        .sort_by("term")
    )
    return (
        totals["term"].combine_chunks(),
        totals["moment"].to_numpy(),
        totals["squares"].to_numpy(),
    )


def _multiply(design: DataFrame, terms: pa.Array, vectors: np.ndarray) -> np.ndarray:
    partial_products = design.mapInArrow(
        partial(normal_products, terms=terms, vectors=vectors),
        "cell long, product double",
    )
    cells = (
        partial_products.groupBy("cell")
        .agg(F.sum("product").alias("product"))
        .toArrow()
    )
    return np.bincount(
        cells["cell"].to_numpy(), cells["product"].to_numpy(), vectors.size
    ).reshape(vectors.shape)


def _conjugate_gradients(
    matmul: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve a positive semi-definite system for all columns of `rhs` at once using block conjugate gradients."""
    solution = np.zeros(rhs.shape)
    residuals = rhs
    directions = _orthonormal_basis(rhs, TOLERANCE)
    while directions.size and np.linalg.norm(residuals, axis=0).max() > TOLERANCE:
        products = matmul(directions)
        eigenvalues, transform = np.linalg.eigh(directions.T @ products)
        # Drop directions with near-zero eigenvalues: they are rounding noise that no solution could remove.
        transform = transform[:, eigenvalues > TOLERANCE] / np.sqrt(
            eigenvalues[eigenvalues > TOLERANCE]
        )
        directions = directions @ transform
        products = products @ transform
        step_sizes = directions.T @ residuals
        if np.abs(step_sizes).max(initial=0) < TOLERANCE / 100:
            break
        solution = solution + directions @ step_sizes
        residuals = residuals - products @ step_sizes
        directions = _orthonormal_basis(
            residuals - directions @ (products.T @ residuals), TOLERANCE / 10
        )
    return solution


def _orthonormal_basis(vectors: np.ndarray, tolerance: float) -> np.ndarray:
    """Return an orthonormal basis for `vectors`, keeping only directions with singular values above `tolerance`."""
    basis, singular_values, _ = np.linalg.svd(vectors, full_matrices=False)
    return basis[:, singular_values > tolerance]


def _solve_normal_equations(
    terms: list[str], gram: np.ndarray, sum_squares: np.ndarray, num_observations: int
) -> OLSFit:
    """Solve the normal equations from a Gram matrix whose last row and column belong to the target.

    Terms are normalized using `sum_squares` so that singularity detection does not depend on units.
    """
    scale = np.sqrt(np.where(sum_squares[:-1] > 0, sum_squares[:-1], 1.0))
    eigenvalues, eigenvectors = np.linalg.eigh(gram[:-1, :-1] / np.outer(scale, scale))
    eigenvectors /= scale[:, None]
    is_nonzero = eigenvalues > 1e-11
    inverse = (eigenvectors[:, is_nonzero] / eigenvalues[is_nonzero]) @ eigenvectors[
        :, is_nonzero
    ].T
    coefficients = inverse @ gram[:-1, -1]
    null_space = eigenvectors[:, ~is_nonzero] / np.linalg.norm(
        eigenvectors[:, ~is_nonzero], axis=0
    )
    residual_sum_squares = max(gram[-1, -1] - coefficients @ gram[:-1, -1], 0.0)
    return OLSFit(
        terms, coefficients, null_space, inverse, residual_sum_squares, num_observations
    )
