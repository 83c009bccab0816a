"""Variant loadings on the principal axes, used to project new samples onto those axes."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genoframe.functions.variants import site_key
from genoframe.operators.carriers import CarrierMatrix, explode_carrier_calls
from genoframe.operators.groups import hint_shuffle_join, hint_join_by_size
from genoframe.operators.ordination import Ordination, is_nonzero_eigenvalue


def compute_row_loadings(
    matrix: CarrierMatrix, k: int, power: float = 0.5
) -> DataFrame:
    """Return n_carriers and the `loadings` on the top `k` axes per row_key of a binary matrix.

    A loading is the sum of the carriers' coordinates divided by eigenvalue^power. With the default
    power, the squared loadings of each axis sum to 1.
    """

    def scale(entry: Column, eigenvalue: Column) -> Column:
        return F.when(
            is_nonzero_eigenvalue(eigenvalue), entry / F.pow(eigenvalue, power)
        ).otherwise(0.0)

    matrix = matrix.checkpointed()
    loadings = F.zip_with("coordinates", "eigenvalues", scale).alias("loadings")
    scaled_coordinates = Ordination(matrix).axes(k).select("sample_idx", loadings)
    return (
        matrix.entries()
        .join(hint_join_by_size(scaled_coordinates, matrix.samples.size), "sample_idx")
        .groupBy("row_key")
        .agg(F.count("*").alias("n_carriers"), _sum_loadings(k).alias("loadings"))
    )


@dataclass(frozen=True)
class SiteAxes:
    """Projection model with the panel's carrier `frequency` and axis `loadings` per site_key."""

    sites: DataFrame

    @classmethod
    def learn(cls, panel: CarrierMatrix, targets: DataFrame, k: int) -> "SiteAxes":
        """Fit `k` axes on a panel's `of_sites` matrix, using only the sites in `targets`."""
        target_sites = targets.select(site_key().alias("row_key")).distinct()
        pieces = panel.pieces.join(
            hint_shuffle_join(target_sites), "row_key", "left_semi"
        )
        filtered_panel = CarrierMatrix(pieces, panel.samples)
        loadings = compute_row_loadings(filtered_panel, k, power=1)
        frequency = (F.col("n_carriers") / panel.samples.size).alias("frequency")
        return cls(
            loadings.select(F.col("row_key").alias("site_key"), frequency, "loadings")
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SiteAxes":
        """Load axes written by `save`."""
        return cls(spark.read.parquet(path))

    def save(self, path: str) -> None:
        """Write the axes as a new Parquet table."""
        self.sites.write.parquet(path)

    def place(self, variants: DataFrame, callsets: DataFrame, k: int) -> DataFrame:
        """Project each sample onto the first `k` axes, using its calls in its own variant set.

        Adds `coordinates` without refitting. Projecting a panel sample reproduces its original
        coordinates.
        """
        carried_sites = (
            explode_carrier_calls(variants, "variant_set_id")
            .drop("genotype")
            .distinct()
        )
        loading_sums = (
            carried_sites.join(hint_shuffle_join(self.sites), "site_key")
            .groupBy("callset_id", "variant_set_id")
            .agg(_sum_loadings(k).alias("sums"))
        )
        centroid = self.sites.agg(_sum_loadings(k, F.col("frequency"))).first()[0]
        coordinates = [
            F.coalesce(F.get("sums", index), F.lit(0.0)) - (offset or 0.0)
            for index, offset in enumerate(centroid)
        ]
        with_sums = callsets.join(
            loading_sums, ["callset_id", "variant_set_id"], "left"
        )
        return with_sums.select(
            *callsets.columns, F.array(coordinates).alias("coordinates")
        )


def _sum_loadings(k: int, weight: Column | int = 1) -> Column:
    return F.array([F.sum(F.get("loadings", index) * weight) for index in range(k)])
