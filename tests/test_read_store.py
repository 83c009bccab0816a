"""Read jobs return the same rows from the read store and scan only the required bins."""

import re
import shutil

import pytest

from genoframe.operators.regions import Region
from genoframe.plans.catalog import discover_plans
from genoframe.plans.reads.search import reads_region_scan
from genoframe.plans.reads.storage import reads_ingest
from genoframe.sources.tables import Tables
from genoframe.stores import binned
from genoframe.stores.cohort_store import Cohorts
from genoframe.stores.read_store import ReadStore, fetch_reads
from tests.support.compare import assert_matches_sql, get_executed_plan, collect_tuples
from tests.support.rows import read

JOBS = """pileup_report coverage_report depth_report tumor_normal_diff reads_region_scan
    panel_pileups pileup_lines gene_coverage coverage_gaps gene_difference_burden""".split()
GENOME_JOBS = (
    """reads_genome_scan read_depth cigar_depth depth_intervals genome_coverage
    depth_histogram approx_depth_quantiles read_integrity_audit quality_by_cycle mate_pairs
    duplicate_reads read_bases base_frequencies allele_calls indel_evidence tumor_normal_join
    discordant_positions cigar_tumor_normal_diff recurrent_differences
    tumor_normal_depth_ratio""".split()
)
JOBS_WITH_VARIANTS = [
    "read_genotyping",
    "read_genotype_concordance",
    "novel_tumor_alleles",
]


@pytest.fixture(scope="module")
def without_reads(spark, awkward, tmp_path_factory):
    """The `awkward` tables with reads and variants replaced by `store`, `ingested`, `cohorts`."""
    folder = tmp_path_factory.mktemp("stored") / "tables"
    ignore_sources = shutil.ignore_patterns("aligned_reads.*", "variant_records.*")
    shutil.copytree(awkward, folder, ignore=ignore_sources)
    reads_ingest(spark, awkward, output=f"{folder}/ingested")
    Cohorts(Tables(spark, awkward), ()).save_snapshot(f"{folder}/cohorts")
    ReadStore.create(Tables(spark, awkward).reads(), f"{folder}/store")
    return str(folder)


def get_input_partitions(df):
    return sorted(
        path.split("/mapped/")[1].rpartition("/")[0] for path in df.inputFiles()
    )


def get_partition_filters(df):
    return " ".join(
        re.findall(r"PartitionFilters: \[(.*?)\], PushedFilters", get_executed_plan(df))
    )


@pytest.mark.parametrize("name", JOBS + GENOME_JOBS)
def test_job_returns_same_rows_from_store(spark, awkward, without_reads, name):
    result = discover_plans()[name](
        spark, without_reads, store=f"{without_reads}/store"
    )
    assert_matches_sql(result, name, awkward)


@pytest.mark.parametrize("name", ["approx_library_complexity", "copy_number_segments"])
def test_job_returns_same_estimates_from_store(spark, awkward, without_reads, name):
    plan = discover_plans()[name]
    from_store = plan(spark, without_reads, store=f"{without_reads}/store").collect()
    expected = [
        pytest.approx(tuple(row)) for row in sorted(plan(spark, awkward).collect())
    ]
    assert list(map(tuple, sorted(from_store))) == expected


@pytest.mark.parametrize("name", JOBS_WITH_VARIANTS)
def test_read_and_variant_job_runs_without_source_tables(
    spark, awkward, without_reads, name
):
    stores = {
        "read_store": f"{without_reads}/store",
        "variant_store": f"{without_reads}/cohorts",
    }
    assert_matches_sql(
        discover_plans()[name](spark, without_reads, **stores), name, awkward
    )


@pytest.mark.parametrize(
    "name", ["pileup_report", "depth_report", "read_integrity_audit"]
)
def test_ingested_reads_serve_as_a_store(spark, awkward, without_reads, name):
    result = discover_plans()[name](
        spark, without_reads, store=f"{without_reads}/ingested"
    )
    assert_matches_sql(result, name, awkward)


def test_round_trip_preserves_columns_and_duplicates(spark, tables_of, tmp_path):
    reads = [read("mapped", 5, "AC"), read("unmapped", None, "GT")]
    tables = Tables(
        spark, tables_of(aligned_reads=[*reads * 3, read("once", 9, "A", set_id="b")])
    )
    ReadStore.create(tables.reads(), f"{tmp_path}/store")
    reads_ingest(spark, tables.folder, output=f"{tmp_path}/ingested")
    for layout in ("store", "ingested"):
        for set_ids in ([], ["b"], ["absent"]):
            fetched_df = fetch_reads(tables, f"{tmp_path}/{layout}", sets=set_ids)
            assert sorted(fetched_df.collect()) == sorted(
                tables.reads(*set_ids).collect()
            )


def test_incomplete_ingest_is_rejected(spark, awkward, tmp_path):
    tables = Tables(spark, awkward)
    tables.reads().write.parquet(f"{tmp_path}/reads")
    with pytest.raises(FileNotFoundError):
        fetch_reads(tables, str(tmp_path))


def test_genome_job_prunes_partitions_of_other_sets(spark, without_reads, configure):
    configure({"spark.sql.maxMetadataStringLength": "5000"})
    reads = fetch_reads(
        Tables(spark, without_reads), f"{without_reads}/store", sets=["wanted"]
    )
    assert "wanted" in get_partition_filters(reads)


def test_set_contig_and_bin_are_partition_filters(spark, without_reads, configure):
    configure({"spark.sql.maxMetadataStringLength": "5000"})
    scan_df = reads_region_scan(spark, without_reads, store=f"{without_reads}/store")
    filters = get_partition_filters(scan_df)
    assert all(f"{name}#" in filters for name in ("read_group_set_id", "contig", "bin"))


def test_region_queries_scan_only_required_bins(
    spark, tables_of, tmp_path, monkeypatch
):
    reads = [
        read("long", 5, "A" * 300, set_id="007"),
        read("before", 190, "A" * 10, set_id="007"),
        read("inside", 200, "AC", set_id="007"),
        read("other set", 200, "AC", set_id="7"),
        read("other contig", 200, "AC", set_id="007", contig="01"),
        read("odd names", 200, "AC", set_id="{a,*}:[+ %41", contig=""),
        read("unmapped", None, "AC"),
    ]
    reads_df = Tables(spark, tables_of(aligned_reads=reads * 2)).reads()
    store = ReadStore.create(reads_df, str(tmp_path), bin_width=100)
    region = Region("1", 200, 210)
    starting = store.starting_in("007", region)
    overlapping = store.overlapping("007", region)
    assert collect_tuples(starting, "read_id", "bin", "n_copies") == [("inside", 2, 2)]
    assert collect_tuples(overlapping, "read_id") == [("inside",), ("long",)]
    assert collect_tuples(store.unmapped(), "read_id") == [("unmapped",)]
    assert get_input_partitions(starting) == ["read_group_set_id=007/contig=1/bin=2"]
    assert get_input_partitions(overlapping) == [
        f"read_group_set_id=007/contig=1/bin={n}" for n in (0, 2)
    ]
    assert collect_tuples(store.near(Region("", 0, 10**18)), "read_id") == [
        ("odd names",)
    ]
    assert get_input_partitions(store.starting_in("007", Region("1", 201, 10**9))) == []

    monkeypatch.setattr(binned, "MAX_OPENED_BINS", 0)
    assert collect_tuples(store.near(region, ["007"]), "read_id") == [("inside",)]
    with pytest.raises(FileExistsError):
        ReadStore.create(reads_df, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        ReadStore.open(spark, f"{tmp_path}/mapped")


def test_sparse_bins_share_files_and_only_duplicates_are_sorted(
    spark, tables_of, tmp_path, sorted_for_copies
):
    reads = [
        read(f"r{n}", n * 10**6, "AC", set_id="007", contig="01") for n in range(300)
    ]
    reads += [reads[5], read("odd names", 7, "A", set_id="{a,*}:[+ %41", contig="")]
    source = tables_of(aligned_reads=reads)
    bins = discover_plans()["reads_binned_store"](spark, source, output=str(tmp_path))
    assert_matches_sql(bins, "reads_binned_store", source)
    assert sorted_for_copies == [2]

    store = ReadStore.open(spark, str(tmp_path))
    assert len(get_input_partitions(store.mapped())) == 2
    result = store.starting_in("007", Region("01", 5 * 10**6, 7 * 10**6))
    assert collect_tuples(result, "read_id", "bin", "n_copies") == [
        ("r5", 5, 2),
        ("r6", 6, 1),
    ]
    assert get_input_partitions(result) == ["read_group_set_id=007/pack=0"]
    assert collect_tuples(store.near(Region("", 0, 10**18)), "read_id") == [
        ("odd names",)
    ]
    tables = Tables(spark, source)
    assert sorted(fetch_reads(tables, str(tmp_path)).collect()) == sorted(
        tables.reads().collect()
    )
