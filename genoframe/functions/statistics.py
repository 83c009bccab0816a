"""Tail probabilities that have no built-in Spark function."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def chi_square_tail(statistic: Column | str) -> Column:
    """Return the upper-tail probability of a chi-square statistic with one degree of freedom."""

    def compute_p_values(values: pa.Array) -> pa.Array:
        p_values = [
            x if x is None else math.erfc(math.sqrt(x / 2)) for x in values.to_pylist()
        ]
        return pa.array(p_values, pa.float64())

    return F.arrow_udf(compute_p_values, "double")(statistic)


def hardy_weinberg_p(n_hom_ref: str, n_het: str, n_hom_alt: str) -> Column:
    """Return the Hardy-Weinberg exact test p-value for three count columns; null if all are 0.

    Following Wigginton et al. (2005), this is the total probability of all heterozygote counts no
    more likely than the observed one, conditional on both allele counts.
    """

    def compute_p_values(
        hom_ref: pa.Array, het: pa.Array, hom_alt: pa.Array
    ) -> pa.Array:
        counts = np.column_stack([hom_ref, het, hom_alt])
        distinct, inverse = np.unique(counts, axis=0, return_inverse=True)
        return pa.array(
            [_exact_p(*row) for row in distinct.tolist()], pa.float64()
        ).take(inverse)

    return F.arrow_udf(compute_p_values, "double")(n_hom_ref, n_het, n_hom_alt)


def _exact_p(n_hom_ref: int, n_het: int, n_hom_alt: int) -> float | None:
    n_minor, n_major = sorted([2 * n_hom_ref + n_het, 2 * n_hom_alt + n_het])
    if not n_major:
        return None
    # Each step of the recurrence replaces one homozygote of each type with two heterozygotes.
    hets = np.arange(n_minor % 2, n_minor, 2, dtype=float)
    log_ratios = np.log((n_minor - hets) * (n_major - hets) / ((hets + 1) * (hets + 2)))
    log_weights = np.cumulative_sum(log_ratios, include_initial=True)
    weights = np.exp(log_weights - log_weights.max())
    return float(
        weights[log_weights <= log_weights[n_het // 2] + 1e-9].sum() / weights.sum()
    )
