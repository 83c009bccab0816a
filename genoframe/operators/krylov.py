"""Block Krylov PCA for cohorts whose similarity matrix is too large to materialize.

S = X'X is only applied to a few vectors at a time, as X'(XV), in one distributed pass over the
sparse carrier matrix. The current vectors are the columns of a tall-skinny `Panel` with one row per
sample. The solver sees only their Gram matrix and updates them through linear combinations.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoframe.functions.arrow import (
    flatten_lists,
    lists_to_matrix,
    matrix_to_lists,
    parent_row_indices,
)
from genoframe.operators.carriers import CarrierMatrix
from genoframe.operators.groups import (
    join_group_aggregate,
    hint_shuffle_join,
    sum_vectors,
)
from genoframe.sources.folders import checkpointed

# An eigenpair (e, v) of the centered matrix B has converged once |Bv - ev| <= TOLERANCE * e.
TOLERANCE = 1e-6
MAX_PASSES = 100

# Panels of up to this many cells (256 MB) stay on the driver, and their newest columns are broadcast.
MAX_BROADCAST_CELLS = 2**25

# Oversampling beyond the k requested vectors, and how many passes' worth of vectors a restart keeps.
_N_EXTRA_VECTORS = 8
_MAX_RETAINED_PASSES = 4

_PARTIAL_SUMS_SCHEMA = "block bigint, cells array<double>"


@dataclass(frozen=True)
class Spectrum:
    """Eigenvalues, a `vector` of eigenvector entries per sample_idx, and the grand sum of S."""

    values: np.ndarray
    vectors: DataFrame
    total: float


class Panel(Protocol):
    """A matrix W with one row per sample, initialized to a column of ones plus random columns."""

    def advance(self, coeffs: np.ndarray, n_new: int) -> np.ndarray:
        """Replace W with W @ coeffs, append S times its last `n_new` columns, and return W'W."""

    def vectors(self, coeffs: np.ndarray) -> DataFrame:
        """Return the rows of W @ coeffs as sample_idx and vector."""


def compute_leading_eigenpairs(
    matrix: CarrierMatrix, members: DataFrame, k: int
) -> Spectrum:
    """Compute the top `k` eigenpairs of S, restricted to `members` samples and double-centered."""
    block_width = k + _N_EXTRA_VECTORS
    max_columns = 1 + 2 * (_MAX_RETAINED_PASSES + 1) * block_width
    can_broadcast = matrix.samples.size * max_columns <= MAX_BROADCAST_CELLS
    panel: Panel = (_BroadcastPanel if can_broadcast else _JoinedPanel)(
        matrix, members, block_width
    )

    # `basis` and `image` express the centered search vectors V, and BV, in terms of panel columns.
    gram = panel.advance(np.eye(1 + block_width), 1 + block_width)
    total = gram[0, 1 + block_width]
    basis = _build_centering_matrix(gram)[:, 1 : 1 + block_width]
    image = (
        _build_centering_matrix(gram)[:, 1 + block_width :] @ basis[: 1 + block_width]
    )
    for _ in range(MAX_PASSES):
        ritz_values, basis, image = _rayleigh_ritz(gram, basis, image)
        residuals = (image - basis * ritz_values)[:, :block_width]
        residual_norms = np.sqrt(
            (residuals * (gram @ residuals)).sum(axis=0).clip(min=0)
        )
        unconverged = residual_norms > TOLERANCE * (
            ritz_values[:block_width] + 1e-4 * ritz_values.max(initial=1)
        )
        if not unconverged[:k].any():
            padding = (0, max(0, k - len(ritz_values)))
            vectors = panel.vectors(np.pad(basis[:, :k], ((0, 0), padding)))
            return Spectrum(np.pad(ritz_values[:k], padding), vectors, float(total))

        n_retained = min(len(ritz_values), _MAX_RETAINED_PASSES * block_width)
        n_new = int(unconverged.sum())
        directions = residuals[:, unconverged] / residual_norms[unconverged]
        coeffs = np.hstack(
            [
                np.eye(len(gram), 1),
                image[:, :n_retained],
                basis[:, :n_retained],
                directions,
            ]
        )
        gram = panel.advance(coeffs, n_new)
        _, old_image, basis, new_image = np.hsplit(
            _build_centering_matrix(gram), [1, 1 + n_retained, -n_new]
        )
        image = np.hstack([old_image, new_image])
    raise RuntimeError(f"principal axes did not converge in {MAX_PASSES} passes")


def _build_centering_matrix(gram: np.ndarray) -> np.ndarray:
    """Build the coefficients that mean-center each panel column, using the column of ones."""
    return np.eye(len(gram)) - np.eye(len(gram), 1) * gram[0] / gram[0, 0]


def _rayleigh_ritz(
    gram: np.ndarray, basis: np.ndarray, image: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the Ritz pairs of B in the span of `basis`, and their images, largest value first."""
    gram_eigvals, gram_eigvecs = np.linalg.eigh(basis.T @ gram @ basis)
    is_independent = gram_eigvals > 1e-6
    orthonormal = gram_eigvecs[:, is_independent] / np.sqrt(
        gram_eigvals[is_independent]
    )
    projected = orthonormal.T @ basis.T @ gram @ image @ orthonormal
    ritz_values, rotation = np.linalg.eigh((projected + projected.T) / 2)
    coeffs = orthonormal @ rotation[:, ::-1]
    return ritz_values[::-1].clip(min=0), basis @ coeffs, image @ coeffs


class _BroadcastPanel:
    """A panel small enough to broadcast, so that a pass over X shuffles only partial sums."""

    def __init__(self, matrix: CarrierMatrix, members: DataFrame, block_width: int):
        self._samples = matrix.samples
        self._rows = _assemble_matrix_rows(matrix)
        self._members = np.sort(
            members.select("sample_idx").toArrow()["sample_idx"].to_numpy()
        )
        self._columns = np.random.default_rng(0).uniform(
            -1, 1, (len(self._members), 1 + block_width)
        )
        self._columns[:, 0] = 1

    def advance(self, coeffs: np.ndarray, n_new: int) -> np.ndarray:
        transformed = self._columns @ coeffs
        vectors = np.zeros((n_new, self._samples.size))
        vectors[:, self._members] = transformed[:, -n_new:].T
        self._columns = np.hstack([transformed, self._multiply(vectors)[self._members]])
        return self._columns.T @ self._columns

    def vectors(self, coeffs: np.ndarray) -> DataFrame:
        data = {
            "sample_idx": self._members,
            "vector": matrix_to_lists(self._columns @ coeffs),
        }
        return self._rows.sparkSession.createDataFrame(pa.table(data))

    def _multiply(self, vectors: np.ndarray) -> np.ndarray:
        n_blocks = self._samples.n_blocks
        block_size = self._samples.block_size
        broadcast_vectors = self._rows.sparkSession.sparkContext.broadcast(vectors)

        def multiply_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            product = np.zeros((len(broadcast_vectors.value), n_blocks * block_size))
            for batch in batches:
                members, offsets = flatten_lists(batch["members"])
                counts = flatten_lists(batch["counts"])[0]
                row_indices = parent_row_indices(offsets)
                weighted_counts = counts * batch["weight"].to_numpy()[row_indices]
                for vector, result in zip(broadcast_vectors.value, product):
                    scores = np.bincount(row_indices, counts * vector[members])
                    result += np.bincount(
                        members, weighted_counts * scores[row_indices], len(result)
                    )
            by_block = matrix_to_lists(product.T.reshape(n_blocks, -1))
            yield pa.record_batch({"block": np.arange(n_blocks), "cells": by_block})

        partial_sums = self._rows.mapInArrow(multiply_partition, _PARTIAL_SUMS_SCHEMA)
        product = _collect_partial_sums(
            partial_sums, n_blocks, block_size * len(vectors)
        )
        broadcast_vectors.destroy()
        return product.reshape(-1, len(vectors))


class _JoinedPanel:
    """A panel of any size, stored as a DataFrame and multiplied by joining with the entries of X."""

    def __init__(self, matrix: CarrierMatrix, members: DataFrame, block_width: int):
        self._entries = matrix.checkpointed().entries()
        random_cols = [
            F.xxhash64("sample_idx", F.lit(seed)) / 2.0**63
            for seed in range(block_width)
        ]
        self._table = members.select(
            "sample_idx", F.array(F.lit(1.0), *random_cols).alias("vector")
        )

    def advance(self, coeffs: np.ndarray, n_new: int) -> np.ndarray:
        transformed = self.vectors(coeffs)
        new_vectors = transformed.withColumn("vector", F.slice("vector", -n_new, n_new))
        product = self._multiply(new_vectors, n_new).withColumnRenamed(
            "vector", "product"
        )
        appended = F.concat(
            "vector", F.coalesce("product", F.array_repeat(F.lit(0.0), n_new))
        )
        joined = transformed.join(hint_shuffle_join(product), "sample_idx", "left")
        self._table = checkpointed(
            joined.select("sample_idx", appended.alias("vector"))
        )

        def compute_partial_gram(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                rows = lists_to_matrix(batch["vector"])
                cells = matrix_to_lists(rows.T @ rows)
                yield pa.record_batch({"block": np.arange(len(cells)), "cells": cells})

        n_columns = coeffs.shape[1] + n_new
        return _collect_partial_sums(
            self._table.mapInArrow(compute_partial_gram, _PARTIAL_SUMS_SCHEMA),
            n_columns,
            n_columns,
        )

    def vectors(self, coeffs: np.ndarray) -> DataFrame:
        @F.arrow_udf("array<double>")
        def apply_coeffs(rows: pa.Array) -> pa.Array:
            return matrix_to_lists(lists_to_matrix(rows) @ coeffs)

        return self._table.withColumn("vector", apply_coeffs("vector"))

    def _multiply(self, vectors: DataFrame, n_vectors: int) -> DataFrame:
        def sum_weighted_vectors(
            entries: DataFrame, key: str, weight_expr: str
        ) -> DataFrame:
            sums = [
                F.sum(F.expr(weight_expr) * F.get("vector", index))
                for index in range(n_vectors)
            ]
            return entries.groupBy(key).agg(F.array(sums).alias("vector"))

        scores = sum_weighted_vectors(
            self._entries.join(hint_shuffle_join(vectors), "sample_idx"),
            "row_key",
            "count",
        )
        scored_entries = join_group_aggregate(
            self._entries, hint_shuffle_join(scores), ["row_key"]
        )
        return sum_weighted_vectors(scored_entries, "sample_idx", "count * weight")


def _assemble_matrix_rows(matrix: CarrierMatrix) -> DataFrame:
    """Assemble and checkpoint the full rows of X; no row is longer than a panel column."""
    if matrix.samples.n_blocks == 1:
        return matrix.checkpointed().pieces.select("weight", "members", "counts")
    return checkpointed(
        matrix.pieces.groupBy("row_key", "weight")
        .agg(F.collect_list(F.struct("members", "counts")).alias("row"))
        .selectExpr(
            "weight", "flatten(row.members) AS members", "flatten(row.counts) AS counts"
        )
    )


def _collect_partial_sums(
    partial_sums: DataFrame, n_blocks: int, n_cells: int
) -> np.ndarray:
    """Aggregate the per-task partial sums in Spark and collect the result as a matrix."""
    sums = sum_vectors(partial_sums, ["block"], "cells").toArrow()
    result = np.zeros((n_blocks, n_cells))
    result[sums["block"].to_numpy()] = flatten_lists(sums["cells"])[0].reshape(
        -1, n_cells
    )
    return result
