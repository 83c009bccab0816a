"""Plans that query and count variant records by region.

Records on contigs that cannot be normalized, including X and Y, are dropped. Unless a plan states
otherwise, a record belongs to the region containing its start position, and duplicate rows are
counted separately.

If `store` points to the output of `cohort_store`, a plan reads only the bins it needs. The output
of `variants_ingest` is also accepted as a `store`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genoframe.functions.arrays import null_if_empty
from genoframe.functions.contigs import MEGABASE, position_bin
from genoframe.functions.genotypes import call_count
from genoframe.functions.variants import (
    is_variant_by_alternates,
    is_variant_by_reference,
)
from genoframe.operators import panels
from genoframe.operators.groups import join_group_aggregate, cross_join_catalog
from genoframe.operators.intervals import points_to_ranges, split_ranges_by_bin
from genoframe.operators.regions import Region, RegionLists, join_overlapping_records
from genoframe.plans.defaults import BRCA1, KLOTHO_SNP
from genoframe.sources.folders import new_output_path
from genoframe.sources.tables import Tables
from genoframe.sources.variants import (
    normalize_contigs,
    to_source_schema,
    write_json_lines,
)
from genoframe.stores.cohort_store import Cohorts, open_cohort_tables, open_cohorts


def snp_report(
    spark: SparkSession,
    data_dir: str,
    *,
    sets: Sequence[str] = (),
    region: Region = KLOTHO_SNP,
    store: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Count each cohort's variants and reference blocks at one SNP, and list their sites.

    A record counts as a variant if it has an alternate, and is listed unless its reference is N.
    Matching records are also written to `output` as JSON lines in the source schema. For a long
    region, use `variant_sites`, which returns the sites as separate rows.
    """
    cohorts = open_cohorts(Tables(spark, data_dir), sets, store)
    region_records = normalize_contigs(
        cohorts.records(region).filter(region.holds_record())
    )
    write_json_lines(
        to_source_schema(region_records),
        output or new_output_path(spark, "snp-records"),
    )

    site_line = F.format_string("Reference: %s @ %d\n", "contig", "start_pos")
    per_position = region_records.groupBy("variant_set_id", "contig", "start_pos").agg(
        *panels.record_class_aggregates(is_variant_by_alternates()),
        F.repeat(site_line, F.count_if(is_variant_by_reference()).cast("int")).alias(
            "lines"
        ),
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("start_pos", "lines")))["lines"]
    report = per_position.groupBy("variant_set_id").agg(
        *(F.sum(name).alias(name) for name in ("n_records", "n_variants", "n_blocks")),
        F.rtrim(F.concat_ws("", sorted_lines), F.lit("\n")).alias("site_lines"),
    )
    return _fill_missing_sets(cohorts, report).fillna("")


def gene_report(
    spark: SparkSession,
    data_dir: str,
    *,
    sets: Sequence[str] = (),
    region: Region = BRCA1,
    store: str | None = None,
) -> DataFrame:
    """Count each cohort's variants and reference blocks in one gene; blocks have reference N."""
    cohorts = open_cohorts(Tables(spark, data_dir), sets, store)
    region_records = normalize_contigs(
        cohorts.records(region).filter(region.holds_record())
    )
    report = region_records.groupBy("variant_set_id").agg(
        *panels.record_class_aggregates(is_variant_by_reference())
    )
    return _fill_missing_sets(cohorts, report)


def variant_sites(
    spark: SparkSession,
    data_dir: str,
    *,
    sets: Sequence[str] = (),
    region: Region | None = None,
    store: str | None = None,
) -> DataFrame:
    """List start positions of records whose reference is not N, in one region or genome-wide."""
    records = open_cohorts(Tables(spark, data_dir), sets, store).records(region)
    region_records = normalize_contigs(
        records.filter(region.holds_record()) if region else records
    )
    return region_records.filter(is_variant_by_reference()).select(
        "variant_id", "variant_set_id", "contig", "start_pos"
    )


def snp_panel_report(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Count each cohort's variants, reference blocks and carriers at every SNP panel locus."""
    tables = Tables(spark, data_dir)
    cohorts = open_cohorts(tables, store=store)
    loci = tables["snp_loci"]
    counts = panels.count_records_at_loci(
        _load_records_near_panel(cohorts, points_to_ranges(loci), reaching=True), loci
    )
    locus_set_pairs = cross_join_catalog(
        loci, _get_sets_with_samples(cohorts), "variant_set_id"
    )
    return (
        join_group_aggregate(
            locus_set_pairs, counts, ["contig", "pos", "variant_set_id"], "left"
        )
        .select("locus_id", "variant_set_id", "n_variants", "n_blocks", "n_carriers")
        .fillna(0)
    )


def gene_panel_report(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Count each cohort's variants, N blocks and distinct variant sites in every gene."""
    tables = Tables(spark, data_dir)
    cohorts = open_cohorts(tables, store=store)
    genes = tables["gene_regions"]
    counts = panels.count_records_in_genes(
        _load_records_near_panel(cohorts, genes), genes
    )
    return (
        cross_join_catalog(
            genes.select("gene_id"), _get_sets_with_samples(cohorts), "variant_set_id"
        )
        .join(counts, ["gene_id", "variant_set_id"], "left")
        .fillna(0)
    )


def multi_set_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    regions: RegionLists | None = None,
    store: str | None = None,
) -> DataFrame:
    """Fetch each cohort's records within its own `regions`, which default to scan_regions."""
    tables = Tables(spark, data_dir)
    query_regions = tables["scan_regions"] if regions is None else regions
    scan = open_cohorts(tables, store=store).scan(query_regions)
    return normalize_contigs(scan.records).select(
        "variant_id",
        "variant_set_id",
        "contig",
        "start_pos",
        "end_pos",
        "reference_bases",
        F.array_join(null_if_empty(F.col("alternate_bases")), ",").alias("alternates"),
        call_count().alias("n_calls"),
    )


def variants_overlap_scan(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Find the distinct records that overlap each scan region, even if they start before it."""
    tables = Tables(spark, data_dir)
    regions = tables["scan_regions"]
    records = open_cohorts(tables, store=store).records(regions, reaching=True)
    return (
        normalize_contigs(join_overlapping_records(records, regions))
        .select(
            "region_id",
            "variant_id",
            "contig",
            (F.col("overlap_end") - F.col("overlap_start")).alias("overlap_bases"),
            (F.col("start_pos") >= F.col("range_start")).alias("starts_inside"),
        )
        .distinct()
    )


def variants_genome_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    sets: Sequence[str] = (),
    bin_width: int = MEGABASE,
    store: str | None = None,
) -> DataFrame:
    """Compute each cohort's variant density per bin, under both definitions of a variant."""
    by_alternates = is_variant_by_alternates()
    by_reference = is_variant_by_reference()
    return (
        open_cohort_tables(spark, data_dir, store)
        .variants(*sets)
        .groupBy(
            "variant_set_id",
            "contig",
            position_bin("start_pos", bin_width).alias("bin"),
        )
        .agg(
            F.count("*").alias("n_records"),
            F.count_if(by_alternates).alias("n_variants_by_alt"),
            F.count_if(by_reference).alias("n_variants_by_ref"),
            F.count_if(by_alternates != by_reference).alias("n_disputed"),
        )
    )


def genomic_bins(
    spark: SparkSession, data_dir: str, *, bin_width: int = MEGABASE
) -> DataFrame:
    """Split the scan regions into the fixed-width bins used to read and store data."""
    return (
        split_ranges_by_bin(Tables(spark, data_dir)["scan_regions"], bin_width)
        .withColumnsRenamed({"start_pos": "bin_start", "end_pos": "bin_end"})
        .select("region_id", "bin", "set_id", "reference_name", "bin_start", "bin_end")
    )


def scan_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    bin_width: int = MEGABASE,
    store: str | None = None,
) -> DataFrame:
    """Report region scan metrics per cohort: bins and bases requested, records read and kept."""
    tables = Tables(spark, data_dir)
    cohorts = open_cohorts(tables, store=store)
    scan = cohorts.scan(tables["scan_regions"])
    return (
        _get_sets_with_samples(cohorts)
        .join(scan.requested(bin_width), "variant_set_id", "left")
        .join(scan.distinct_bases(), "variant_set_id", "left")
        .join(scan.delivered(), "variant_set_id", "left")
        .fillna(0)
    )


def _load_records_near_panel(
    cohorts: Cohorts, ranges: DataFrame, reaching: bool = False
) -> DataFrame:
    query_regions = ranges.selectExpr(
        "contig AS reference_name", "start_pos", "end_pos"
    )
    return normalize_contigs(cohorts.records(query_regions, reaching))


def _get_sets_with_samples(cohorts: Cohorts) -> DataFrame:
    return cohorts.callsets().select("variant_set_id").distinct()


def _fill_missing_sets(cohorts: Cohorts, report: DataFrame) -> DataFrame:
    set_ids = cohorts.accounts().select("variant_set_id")
    return set_ids.join(report, "variant_set_id", "left").fillna(0)
