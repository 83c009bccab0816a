"""Test the command-line interface."""

import pytest

from genoframe import cli
from genoframe.operators.regions import Region
from genoframe.plans.catalog import discover_plans
from tests.support.compare import collect_tuples
from tests.support.rows import read, record


@pytest.mark.parametrize("name", discover_plans())
def test_every_plan_has_help(name, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([name, "--help"])
    assert exc_info.value.code == 0 and "data_dir" in capsys.readouterr().out


def test_parses_regions_per_set():
    command = "two_cohort_pcoa in --no-all-contigs --regions a=chr1:0:5,2:7:9 b=1:0:5 --min-af 0.2"
    options = cli.build_parser().parse_args(command.split())
    assert options.regions == {
        "a": [Region("chr1", 0, 5), Region("2", 7, 9)],
        "b": [Region("1", 0, 5)],
    }
    assert (options.all_contigs, options.min_af) == (False, 0.2)


def test_prints_rows_as_tsv(spark, tables_of, capsys):
    data_dir = tables_of(
        variant_records=[record("v", 7), record("w", 7, set_id="study")]
    )
    cli.main(["gene_report", data_dir, "--sets", "study", "--region", "chr1:0:10"])
    assert capsys.readouterr().out.splitlines() == [
        "variant_set_id\tn_records\tn_variants\tn_blocks",
        "study\t1\t1\t0",
    ]


def test_applies_config_options_and_writes_result_to_parquet(
    spark, tables_of, tmp_path
):
    data_dir = tables_of(aligned_reads=[read("r", 3, "AC", aligned_quality=[9, 10])])
    cli.main(
        [
            "allele_calls",
            data_dir,
            "--min-base-quality",
            "10",
            "--result",
            f"{tmp_path}/rows",
        ]
    )
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/rows")) == [
        ("s", "1", 4, 1, "C")
    ]
