"""Tests for contig normalization, annotations, feed validation, and variant ingest and export."""

import json
import logging

import pytest
from pyspark.sql import functions as F

from genoframe.functions.contigs import normalized_contig
from genoframe.operators.regions import Region
from genoframe.plans.variants import genotypes, search, storage
from genoframe.sources import variants
from tests.support.compare import read_output_lines, collect_tuples
from tests.support.rows import make_feed_line, load, payload, record

FULL_CALL = {
    "callset_id": "s",
    "callset_name": "Zoë",
    "genotype": [0, 1],
    "genotype_likelihood": [-0.5],
    "phaseset": "*",
    "info": {"DP": ["3"]},
}


def test_normalizes_contig_names(spark):
    expected = {"chr17": "17", "17": "17", "chr07": "07", "chrx": "", "": ""}
    expected |= dict.fromkeys(
        ["X", "chrX", "Chr1", "chr1_random", "1 ", "1\n", "chr７"]
    )
    names = spark.createDataFrame([(name,) for name in expected], "name string")
    assert dict(names.select("name", normalized_contig("name")).collect()) == expected


def test_frequencies_compare_as_32_bit_floats(spark, tables_of):
    passing = ["0.7", " 7e-1 ", "+.8", "1."]
    failing = ["0.69", "0,8", "NaN", "Infinity", "1f", "0x1p3"]
    records = [record(text, 1, info={"AF": [text, "1"]}) for text in passing + failing]
    result = genotypes.allele_frequency_filter(
        spark, tables_of(variant_records=records), min_af=0.7
    )
    assert {row.variant_id for row in result.collect()} == set(passing)


def test_region_matching_ignores_contig_prefix(spark, tables_of):
    records = [
        record("a", 5, contig="chr1"),
        record("b", 5),
        record("c", 5, set_id="study"),
    ]
    regions = {
        "atlas": [Region("chrom1", 5, 6), Region("1", 0, 9)],
        "study": [Region("1", 0, 5)],
    }
    result = search.multi_set_scan(
        spark, tables_of(variant_records=records), regions=regions
    )
    assert collect_tuples(result, "variant_id") == [("a",), ("b",)]


def test_snp_report_lists_sites_in_order_and_exports_its_records(
    spark, tables_of, tmp_path
):
    records = [
        record("b", 10, contig="chr1"),
        record("a", 9, reference_bases=None, alternate_bases=None),
        record("block", 9, reference_bases="N", alternate_bases=[]),
        record("other", 30, set_id="study"),
    ]
    folder = tables_of(variant_records=records)
    output = f"{tmp_path}/found"
    report = search.snp_report(
        spark, folder, region=Region("chr1", 9, 11), output=output
    )
    assert collect_tuples(report) == [
        ("atlas", 3, 1, 2, "Reference: 1 @ 9\nReference: 1 @ 10"),
        ("study", 0, 0, 0, ""),
    ]
    assert sorted(json.loads(line)["id"] for line in read_output_lines(output)) == [
        "a",
        "b",
        "block",
    ]


def test_ingest_stores_empty_arrays_as_null(spark, tables_of, tmp_path, caplog):
    call_without_likelihoods = {**FULL_CALL, "genotype_likelihood": []}
    records = [
        record("bare", 1, variant_names=[], alternate_bases=[]),
        record("called", 2, calls=[FULL_CALL, call_without_likelihoods]),
        record("misfit", 3, contig="X"),
    ]
    with caplog.at_level(logging.INFO, "genoframe"):
        storage.variants_ingest(
            spark, tables_of(variant_records=records), output=f"{tmp_path}/t"
        )
    minimal, with_calls = (
        spark.read.parquet(f"{tmp_path}/t").orderBy("variant_id").collect()
    )
    assert (minimal.variant_names, minimal.alternate_bases, minimal.calls) == (
        None,
        None,
        None,
    )
    assert [call.asDict() for call in with_calls.calls] == [
        FULL_CALL,
        {**FULL_CALL, "genotype_likelihood": None},
    ]
    assert "Rows read: 3, dropped for their contig name: 1" in caplog.text


def test_exported_json(spark, tables_of, tmp_path):
    records = [
        record("v", 5, contig="chr2", created=7, calls=[FULL_CALL, {"callset_id": "t"}])
    ]
    storage.variants_export(
        spark, tables_of(variant_records=records), output=f"{tmp_path}/json"
    )
    (line,) = read_output_lines(tmp_path / "json")
    assert json.loads(line) == {
        "id": "v",
        "variantSetId": "atlas",
        "referenceName": "2",
        "start": 5,
        "end": 6,
        "names": [],
        "referenceBases": "A",
        "alternateBases": ["G"],
        "info": {},
        "created": 7,
        "calls": [
            {
                "callSetId": "s",
                "callSetName": "Zoë",
                "genotype": [0, 1],
                "genotypeLikelihood": [-0.5],
                "phaseset": "*",
                "info": {"DP": ["3"]},
            },
            {"callSetId": "t", "genotype": [], "genotypeLikelihood": [], "info": {}},
        ],
    }


def test_json_round_trip_is_lossless(spark, awkward, tmp_path):
    storage.variants_export(spark, awkward, output=f"{tmp_path}/first")
    loaded_df = variants.to_stored_schema(
        variants.read_json_lines(spark, f"{tmp_path}/first")
    )
    variants.write_json_lines(
        variants.to_source_schema(loaded_df), f"{tmp_path}/second"
    )
    assert sorted(read_output_lines(tmp_path / "first")) == sorted(
        read_output_lines(tmp_path / "second")
    )


def test_lossy_export_fails_validation(spark, tables_of, monkeypatch):
    folder = tables_of(variant_records=[record("v", 1, calls=[FULL_CALL])])
    original_write = variants.write_json_lines
    unphased = F.transform("calls", lambda call: call.withField("phaseset", F.lit("")))
    monkeypatch.setattr(
        variants,
        "write_json_lines",
        lambda df, path: original_write(df.withColumn("calls", unphased), path),
    )
    with pytest.raises(RuntimeError, match="does not load as written"):
        storage.variants_export(spark, folder)


def test_refresh_changes_only_the_frequency_annotation(spark, tables_of, tmp_path):
    calls = {"a": [0, 1], "b": [2, 1], "c": [-1, 3]}
    stale_info = {"AF": ["."], "DP": []}
    records = [
        record(
            "a", 1, calls, contig="chr1", alternate_bases=["C", "T"], info=stale_info
        ),
        record("b", 2, {"a": [-1, -1]}, info={"AF": ["0.5"]}),
        record("c", 3, calls=[FULL_CALL]),
    ]
    folder = tables_of(variant_records=records)
    genotypes.allele_frequency_refresh(spark, folder, output=f"{tmp_path}/new")
    refreshed = (
        spark.read.parquet(f"{tmp_path}/new")
        .orderBy("variant_id")
        .toArrow()
        .to_pylist()
    )
    expected_infos = [[("DP", []), ("AF", ["0.5", "0.25"])], [], [("AF", ["0.5"])]]
    before = load(folder, "variant_records")
    assert refreshed == [
        {**row, "info": info} for row, info in zip(before, expected_infos)
    ]


def test_feed_lines_are_quarantined_with_payload_and_reason(
    spark, tables_of, tmp_path, caplog
):
    # All of these malformed payloads are synthetic test data.
    valid = payload()
    json_error = "not one complete JSON object"
    reasons = {
        None: "empty payload",
        " ": "empty payload",
        "503 gateway error": json_error,
        valid[:-1]: json_error,
        valid + " x": json_error,
        valid + valid: json_error,
        f"{valid},{valid}": json_error,
        valid + "]}": json_error,
        valid.replace('"', "'"): json_error,
        f"[{valid}]": json_error,
        payload(start="five"): "field of the wrong type",
        payload(start=5.5): "field of the wrong type",
        payload(7): "field of the wrong type",
        payload(referenceName=1): "field of the wrong type",
        payload(variantSetId={"a": 1}): "field of the wrong type",
        payload(calls="none"): "field of the wrong type",
        payload(None): "missing id",
        payload(end=None): "missing end",
        payload(start=-1): "impossible range",
        payload(start=7): "impossible range",
    }
    with_unknown_fields = payload("7", start=6, seal="?", extra=[{}])
    valid_payloads = [f" {valid}\n", with_unknown_fields, payload(referenceName="X")]
    lines = [
        make_feed_line(i, text) for i, text in enumerate([*reasons, *valid_payloads])
    ]
    with caplog.at_level(logging.INFO, "genoframe"):
        storage.variant_feed_ingest(
            spark, tables_of(variant_feed=lines * 2), output=str(tmp_path)
        )
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert dict(quarantine_df.select("payload", "reason").collect()) == reasons
    assert f"2 accepted, 1 misfit, {len(reasons)} rejected" in caplog.text


def test_refresh_sorts_only_duplicate_records(spark, tables_of, sorted_for_copies):
    records = [record(f"v{n}", n, {"a": [0, 1]}) for n in range(9)]
    folder = tables_of(variant_records=[*records, records[0]])
    refreshed_df = genotypes.allele_frequency_refresh(spark, folder)
    assert collect_tuples(refreshed_df, "variant_id", "af") == [
        (f"v{n}", 0.5) for n in range(9)
    ]
    assert sorted_for_copies == [2]
