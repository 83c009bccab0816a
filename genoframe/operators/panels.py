"""Variant summaries over locus and gene panels, and genotype filling from reference blocks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genoframe.functions.arrays import joined
from genoframe.functions.genotypes import (
    carrier_ids,
    genotype_calls,
    is_homozygous_reference,
)
from genoframe.functions.variants import (
    is_variant_by_alternates,
    is_variant_by_reference,
    site,
)
from genoframe.operators.carriers import explode_carrier_calls
from genoframe.operators.groups import cross_join_catalog, hint_shuffle_join
from genoframe.operators.intervals import (
    points_to_ranges,
    compute_depth_runs,
    overlap_join,
    point_join,
)
from genoframe.operators.regions import VARIANT_JOIN_TILE


def record_class_aggregates(is_variant: Column) -> list[Column]:
    """Return the n_records, n_variants and n_blocks aggregates for a given variant predicate."""
    return [
        F.count("*").alias("n_records"),
        F.count_if(is_variant).alias("n_variants"),
        F.count_if(~is_variant).alias("n_blocks"),
    ]


def count_records_at_loci(variants: DataFrame, loci: DataFrame) -> DataFrame:
    """Count overlapping variants, blocks and their carriers per distinct (contig, pos) and set."""
    positions = points_to_ranges(loci.select("contig", "pos").distinct())
    overlapping = overlap_join(variants, positions, ["contig"], VARIANT_JOIN_TILE)
    # Prepend a null sentinel per record so that records and carriers are counted in one pass.
    exploded = overlapping.select(
        "contig",
        F.col("range_start").alias("pos"),
        "variant_set_id",
        is_variant_by_alternates().alias("is_variant"),
        F.explode(F.array_prepend(carrier_ids(), F.lit(None).cast("string"))).alias(
            "carrier"
        ),
    )
    is_record = F.col("carrier").isNull()
    is_variant = F.col("is_variant")
    return exploded.groupBy("contig", "pos", "variant_set_id").agg(
        F.count_if(is_record & is_variant).alias("n_variants"),
        F.count_if(is_record & ~is_variant).alias("n_blocks"),
        F.count_distinct("carrier").alias("n_carriers"),
    )


def count_records_in_genes(variants: DataFrame, genes: DataFrame) -> DataFrame:
    """Count the variants, N blocks and distinct variant sites starting in each gene, per set."""
    site_counts = (
        variants.groupBy("variant_set_id", site().alias("site"))
        .agg(*record_class_aggregates(is_variant_by_reference()))
        .select("*", "site.*")
    )
    return (
        _join_genes(site_counts, genes)
        .groupBy("gene_id", "variant_set_id")
        .agg(
            F.sum("n_variants").alias("n_variants"),
            F.sum("n_blocks").alias("n_blocks"),
            F.count_if(is_variant_by_alternates()).alias("n_sites"),
        )
    )


def compute_carrier_burden(variants: DataFrame, genes: DataFrame) -> DataFrame:
    """Count the distinct carried sites (n_sites) starting in each gene, per callset_id."""
    return (
        explode_carrier_calls(_join_genes(variants, genes), "gene_id")
        .groupBy("gene_id", "callset_id")
        .agg(F.count_distinct("site_key").alias("n_sites"))
    )


def fill_from_reference_blocks(records: DataFrame, callsets: DataFrame) -> DataFrame:
    """Return the `genotype` and its `evidence` for each distinct variant and sample of one cohort.

    In order of precedence, the evidence is the sample's first `call` in the variant, a homozygous
    reference `block` covering the variant's start, or `none`.
    """
    variants = records.filter(is_variant_by_alternates())
    called_genotypes = (
        variants.select(
            "variant_id", F.posexplode(genotype_calls()).alias("call_index", "call")
        )
        .groupBy("variant_id", "call.callset_id")
        .agg(
            F.min_by(joined(F.col("call.genotype"), "/"), "call_index").alias("called")
        )
    )
    hom_ref_blocks = (
        records.filter(~is_variant_by_alternates())
        .select("contig", "start_pos", "end_pos", F.inline(genotype_calls()))
        .filter(is_homozygous_reference("genotype"))
    )
    variant_starts = variants.select(
        "variant_id", "contig", F.col("start_pos").alias("pos")
    ).distinct()
    # Convert each sample's blocks to disjoint runs first, so overlaps don't duplicate join rows.
    implied_genotypes = overlap_join(
        compute_depth_runs(hom_ref_blocks, ["callset_id", "contig"]),
        points_to_ranges(variant_starts.select("contig", "pos").distinct()),
        ["contig"],
        VARIANT_JOIN_TILE,
    ).selectExpr("callset_id", "contig", "range_start AS pos", "'0/0' AS implied")
    evidence = (
        F.when(F.col("called").isNotNull(), "call")
        .when(F.col("implied").isNotNull(), "block")
        .otherwise("none")
    )
    return (
        cross_join_catalog(variant_starts, callsets.select("callset_id"), "callset_id")
        .join(hint_shuffle_join(called_genotypes), ["variant_id", "callset_id"], "left")
        .join(
            hint_shuffle_join(implied_genotypes),
            ["callset_id", "contig", "pos"],
            "left",
        )
        .select(
            "variant_id",
            "callset_id",
            evidence.alias("evidence"),
            F.coalesce("called", "implied").alias("genotype"),
        )
    )


def _join_genes(variants: DataFrame, genes: DataFrame) -> DataFrame:
    ranges = genes.select("gene_id", "contig", "start_pos", "end_pos")
    return point_join(variants, "start_pos", ranges, ["contig"])
