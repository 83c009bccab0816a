"""Principal coordinate analysis: the leading eigenvectors of the double-centred similarity matrix.

A sample's coordinates are its entries in the unit eigenvectors. Each vector's sign is chosen so
that its largest entry by magnitude is positive, with ties broken by the lowest callset_id. If a
cohort is too small for the requested number of components, the extra components are 0.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from genoframe.functions.arrow import flatten_lists, matrix_to_lists, parent_row_indices
from genoframe.operators import krylov
from genoframe.operators.carriers import CarrierMatrix
from genoframe.operators.similarity import diagonal, compute_similarity_strips
from genoframe.sources.folders import checkpointed

# Up to this many samples, the similarity matrix (at most 128 MB) is decomposed in memory.
MAX_DENSE_SAMPLES = 4096

# Coordinates are rounded so that samples with identical genotypes get identical coordinates.
_DECIMALS = 12

_AXES_SCHEMA = """part string, sample_idx bigint, coordinates array<double>, eigenvalues array<double>,
    trace double, carries boolean"""


def component_columns(
    k: int, source: str = "coordinates", prefix: str = "pc"
) -> list[Column]:
    """Return the first `k` elements of an array column as columns `<prefix>1` to `<prefix>k`."""
    return [F.get(source, index).alias(f"{prefix}{index + 1}") for index in range(k)]


def is_nonzero_eigenvalue(eigenvalue: Column) -> Column:
    """Check whether an eigenvalue exceeds floating-point noise relative to its row's `trace`."""
    return (F.col("trace") > 1e-6) & (eigenvalue > 1e-9 * F.col("trace"))


class Ordination:
    """Computes the principal axes of a carrier matrix, for all samples or for subsets of them.

    Up to `MAX_DENSE_SAMPLES`, the similarity matrix is materialized once and each part is
    decomposed exactly. Larger cohorts use a matrix-free solver; see `krylov`.
    """

    def __init__(self, matrix: CarrierMatrix):
        self.samples = matrix.samples
        self._is_dense = matrix.samples.size <= MAX_DENSE_SAMPLES
        if self._is_dense:
            self._strips = checkpointed(compute_similarity_strips(matrix))
        else:
            self._matrix = matrix.checkpointed()

    def axes(self, k: int, members: DataFrame | None = None) -> DataFrame:
        """Return the sample columns, k `coordinates` and `carries` flag per part and member.

        Each row also has its part's `eigenvalues` and the `trace` of that part's centred matrix.
        `members` lists the (part, sample_idx) pairs to include and defaults to all samples.
        """
        _validate_n_components(k)
        if members is None:
            members = self.samples.frame.withColumn("part", F.lit(""))
        members = members.select("part", F.col("sample_idx").cast("long"))
        axes = (
            self._dense_axes(members, k)
            if self._is_dense
            else self._iterated_axes(members, k)
        )
        return checkpointed(axes.join(self.samples.lookup("*"), "sample_idx"))

    def _dense_axes(self, members: DataFrame, k: int) -> DataFrame:
        size = self.samples.size
        block_size = self.samples.block_size

        def decompose_part(strips: pa.Table, part_members: pa.Table) -> pa.Table:
            part_members = part_members.sort_by("sample_idx")
            indices = part_members["sample_idx"].to_numpy()
            similarity = _assemble_similarity_matrix(strips, size, block_size)[
                np.ix_(indices, indices)
            ]
            values, vectors, trace = _eigendecompose(similarity, k)
            return pa.table(
                {
                    "part": part_members["part"].cast(pa.string()),
                    "sample_idx": indices,
                    "coordinates": matrix_to_lists(vectors),
                    "eigenvalues": matrix_to_lists(np.tile(values, (len(indices), 1))),
                    "trace": np.full(len(indices), trace),
                    "carries": similarity.diagonal() > 0,
                }
            )

        by_part = self._strips.groupBy("part").cogroup(members.groupBy("part"))
        return by_part.applyInArrow(decompose_part, _AXES_SCHEMA)

    def _iterated_axes(self, members: DataFrame, k: int) -> DataFrame:
        axes = members.sparkSession.createDataFrame([], _AXES_SCHEMA).limit(0)
        for (part,) in members.select("part").distinct().toLocalIterator():
            axes = axes.unionByName(self._iterated_part(part, members, k))
        return axes

    def _iterated_part(self, part: str, members: DataFrame, k: int) -> DataFrame:
        matrix = self._matrix.of_part(part)
        spectrum = krylov.compute_leading_eigenpairs(
            matrix, members.filter(F.col("part") == part), k
        )
        diagonal_entries = diagonal(matrix).withColumnRenamed("i", "sample_idx")
        axes = checkpointed(
            _to_signed_coordinates(spectrum)
            .join(diagonal_entries, "sample_idx", "left")
            .fillna(0)
        )
        (trace,) = axes.agg(F.sum("diagonal") - spectrum.total / F.count("*")).first()
        return axes.withColumns(
            {
                "part": F.lit(part),
                "trace": F.lit(trace),
                "carries": F.col("diagonal") > 0,
            }
        ).drop("diagonal")


def compute_axes_matrix_free(matrix: CarrierMatrix, k: int) -> DataFrame:
    """Return each sample's columns, its k `coordinates` and the `eigenvalues`.

    The similarity matrix is never materialized. Unlike `Ordination`, this computes no trace and
    keeps no reusable state, which saves a pass over the carrier matrix and a checkpoint of it.
    """
    _validate_n_components(k)
    samples = matrix.samples
    if samples.size == 0:
        null_array = F.lit(None).cast("array<double>")
        return samples.frame.withColumns(
            {"coordinates": null_array, "eigenvalues": null_array}
        )
    spectrum = krylov.compute_leading_eigenpairs(matrix, samples.frame, k)
    return _to_signed_coordinates(spectrum).join(samples.lookup("*"), "sample_idx")


def compute_explained_variance(axes: DataFrame) -> DataFrame:
    """Return the individual and cumulative variance share per part and nonzero component."""
    cumulative_window = Window.partitionBy("part").orderBy("component")
    return (
        axes.select("part", "trace", "eigenvalues")
        .distinct()
        .select(
            "part",
            "trace",
            F.posexplode("eigenvalues").alias("component", "eigenvalue"),
        )
        .filter(is_nonzero_eigenvalue(F.col("eigenvalue")))
        .withColumn("component", F.col("component") + 1)
        .withColumn("share", F.least(F.col("eigenvalue") / F.col("trace"), F.lit(1.0)))
        .withColumn(
            "cumulative_share",
            F.least(F.sum("share").over(cumulative_window), F.lit(1.0)),
        )
        .drop("trace")
    )


def remove_outliers(
    ordination: Ordination, n_components: int, max_deviations: float, max_passes: int
) -> DataFrame:
    """Iteratively remove outliers on the leading axes and recompute the axes without them.

    Returns each callset_id with the 1-based pass that removed it (`removed_in`) or, for retained
    samples, the final `coordinates`.
    """
    axes = ordination.axes(n_components)
    outlier_dfs = []
    n_retained = ordination.samples.size
    for pass_no in range(1, max_passes + 1):
        is_outlier = _is_outlier(max_deviations, n_retained)
        n_outliers = axes.filter(is_outlier).count()
        if n_outliers == 0:
            break
        outlier_dfs.append(
            axes.filter(is_outlier).select("callset_id", F.lit(pass_no), F.lit(None))
        )
        axes = ordination.axes(n_components, axes.filter(~is_outlier))
        n_retained -= n_outliers
    retained = axes.select(
        "callset_id", F.lit(None).cast("int").alias("removed_in"), "coordinates"
    )
    return reduce(lambda acc, df: acc.union(df), outlier_dfs, retained)


def _validate_n_components(k: int) -> None:
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")


def _to_signed_coordinates(spectrum: krylov.Spectrum) -> DataFrame:
    """Return the sign-normalized `coordinates` and the `eigenvalues` for each sample_idx."""
    entries = [
        F.round(F.get("vector", index), _DECIMALS)
        for index in range(len(spectrum.values))
    ]
    pivots = spectrum.vectors.agg(
        *(F.min_by(entry, F.struct(-F.abs(entry), "sample_idx")) for entry in entries)
    ).first()
    signed_entries = [
        -entry if pivot < 0 else entry for entry, pivot in zip(entries, pivots)
    ]
    return spectrum.vectors.select(
        "sample_idx",
        F.array(signed_entries).alias("coordinates"),
        F.lit(spectrum.values).alias("eigenvalues"),
    )


def _is_outlier(max_deviations: float, n_samples: int) -> Column:
    """Check whether a sample exceeds `max_deviations` standard deviations on any nonzero axis.

    For a centred unit vector of n entries, one standard deviation is 1 / sqrt(n).
    """

    def exceeds_threshold(entry: Column, eigenvalue: Column) -> Column:
        return is_nonzero_eigenvalue(eigenvalue) & (
            entry * entry * n_samples > max_deviations**2 + 1e-8
        )

    return F.array_contains(
        F.zip_with("coordinates", "eigenvalues", exceeds_threshold), True
    )


def _assemble_similarity_matrix(
    strips: pa.Table, size: int, block_size: int
) -> np.ndarray:
    values, offsets = flatten_lists(strips["shared"])
    strip_starts = (
        strips["i"].to_numpy() * size + strips["block"].to_numpy() * block_size
    )
    similarity = np.zeros(size * size)
    similarity[
        (strip_starts - offsets[:-1])[parent_row_indices(offsets)]
        + np.arange(len(values))
    ] = values
    return similarity.reshape(size, size)


def _eigendecompose(
    similarity: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, float]:
    """Double-centre the matrix and return its top k eigenvalues, signed eigenvectors and trace."""
    n = len(similarity)
    values, vectors = np.zeros(k), np.zeros((n, k))
    if n < 2:
        return values, vectors, 0.0
    means = similarity.mean(axis=0)
    centred = similarity - means - means[:, None] + means.mean()
    trace = centred.trace()

    # Subtracting a constant from every entry shifts the constant eigenvector to the bottom of the
    # spectrum, so that even components with eigenvalue 0 sum to 0.
    ascending_values, ascending_vectors = np.linalg.eigh(centred - (trace + 1) / n**2)
    n_components = min(k, n - 1)
    leading_vectors = ascending_vectors[:, ::-1][:, :n_components]
    is_max_abs = np.abs(leading_vectors) >= np.abs(leading_vectors).max(axis=0) - 1e-10
    signs = np.sign(leading_vectors[is_max_abs.argmax(axis=0), np.arange(n_components)])
    values[:n_components] = ascending_values[::-1][:n_components].clip(min=0)
    vectors[:, :n_components] = (leading_vectors * signs).round(_DECIMALS)
    return values, vectors, trace
