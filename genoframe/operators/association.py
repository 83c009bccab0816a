"""Case-control association tests corrected for population stratification (Price et al. 2006).

Carrier status (x) and case status (y) are both regressed on the leading principal coordinates, and
the residuals are tested for correlation. The coordinates are orthonormal and centred, so the
residuals' inner products can be computed from a few sums over each site's carriers.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoframe.functions.statistics import chi_square_tail
from genoframe.functions.variants import is_variant_by_alternates, site, site_key
from genoframe.operators.carriers import (
    CarrierMatrix,
    SampleIndex,
    explode_carrier_calls,
)
from genoframe.operators.groups import hint_shuffle_join, hint_join_by_size
from genoframe.operators.ordination import Ordination, component_columns
from genoframe.sources.folders import checkpointed

# A residual sum of squares below this threshold is treated as floating-point error.
_MIN_VARIANCE = 1e-9


def associations(
    variants: DataFrame, callsets: DataFrame, case_set: str, k: int
) -> DataFrame:
    """Return carrier counts (n_controls, n_cases), chi_square and p_value per shared `site`.

    `variants` and `callsets` must contain only the two cohorts. Samples that carry none of the
    sites present in both are excluded. The statistic is null where ancestry fully explains x or y.
    """
    variants = variants.filter(is_variant_by_alternates())
    is_case = F.col("variant_set_id") == case_set
    shared_sites = checkpointed(
        variants.groupBy(site().alias("site"), site_key().alias("row_key"))
        .agg((F.bool_or(is_case) & F.bool_or(~is_case)).alias("in_both"))
        .filter("in_both")
    )
    samples = SampleIndex.of(callsets)
    join_keys = ["callset_id", "variant_set_id"]
    calls = explode_carrier_calls(variants, "variant_set_id").join(
        samples.lookup(*join_keys), join_keys
    )
    full_matrix = CarrierMatrix.from_presence(
        calls.withColumnRenamed("site_key", "row_key"), samples
    )
    shared_pieces = full_matrix.pieces.join(
        hint_shuffle_join(shared_sites), "row_key", "left_semi"
    )
    matrix = CarrierMatrix(shared_pieces, samples).checkpointed()
    axes = Ordination(matrix).axes(
        k, matrix.entries().select("part", "sample_idx").distinct()
    )

    coordinates = axes.select(
        "sample_idx", is_case.alias("is_case"), *component_columns(k)
    )
    components = coordinates.columns[2:]
    n, n_cases, *case_sums = coordinates.agg(
        F.count("*"),
        F.count_if("is_case"),
        *(
            F.zeroifnull(F.sum(F.when(F.col("is_case"), F.col(name))))
            for name in components
        ),
    ).first()
    site_sums = (
        matrix.entries()
        .join(hint_join_by_size(coordinates, n), "sample_idx")
        .groupBy("row_key")
        .agg(
            F.count_if(~F.col("is_case")).alias("n_controls"),
            F.count_if("is_case").alias("n_cases"),
            *(F.sum(name).alias(name) for name in components),
        )
    )
    x = (F.col("n_controls") + F.col("n_cases")).cast("double")
    xx = x - x * x / max(n, 1) - sum(F.col(name) ** 2 for name in components)
    xy = F.col("n_cases") - x * n_cases / max(n, 1)
    xy -= sum(F.col(name) * total for name, total in zip(components, case_sums))
    yy = F.lit(n_cases - n_cases**2 / max(n, 1) - sum(total**2 for total in case_sums))
    chi_square = F.when(
        F.least(xx, yy) >= _MIN_VARIANCE, (n - 1 - k) * xy * xy / (xx * yy)
    )
    return (
        shared_sites.join(site_sums, "row_key", "left")
        .fillna(0)
        .select("site", "n_controls", "n_cases", chi_square.alias("chi_square"))
        .withColumn("p_value", chi_square_tail("chi_square"))
    )
