"""End-to-end tests for the corpus pipeline. The toxic text is synthetic test data."""

import shutil
from collections import Counter
from unittest import mock

import pytest

import corpus_pipeline
from genoframe.llm import token_files
from genoframe.llm.toxicity import ToxicityModel
from genoframe.sources.folders import stored
from tests.llm.corpora import (
    documents,
    frame,
    make_edge_case_rows,
    sort_rows,
    generate_text,
)
from tests.support.compare import collect_tuples
from tests.support.stops import PlannedStop

CLEAN = range(100, 200)
TOXIC = range(200, 230)
COPY = 300
NEAR_COPY = 301
LEAK = 302


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    benchmark_text = generate_text(-1, 30)
    rows = [
        (i, generate_text(i, 2000 if i == 101 else 200), "web" if i > 103 else "book")
        for i in CLEAN
    ]
    rows += [(i, f"{generate_text(i, 200)} dolt", "web") for i in TOXIC]
    rows += [
        (COPY, generate_text(100, 200), "web"),
        (NEAR_COPY, generate_text(101, 2000) + " more", "web"),
    ]
    rows += [(LEAK, f"{generate_text(LEAK, 3000)} {benchmark_text}", "web")]
    label_rows = [(i, int(i in TOXIC)) for i in range(110, 225)]
    tables = {
        "documents": documents(spark, rows),
        "labels": frame(spark, label_rows, doc_id="int64", toxic="int32"),
        "benchmark": frame(
            spark, [(1, benchmark_text)], item_id="int64", text="string"
        ),
    }
    path = tmp_path_factory.mktemp("corpus")
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def run_stages(spark, docs_df, input_dir):
    for name, stage in corpus_pipeline.STAGES:
        docs_df = stored(stage(spark, docs_df, input_dir), name)
        yield docs_df


def test_each_stage_removes_expected_documents(spark, folder):
    results = list(
        run_stages(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder)
    )
    counts = (Counter(row.doc_id for row in df.collect()) for df in results)
    non_toxic, deduplicated, decontaminated, mixed, encoded = counts
    assert non_toxic == Counter([*CLEAN, COPY, NEAR_COPY, LEAK])
    assert deduplicated == Counter([*CLEAN, LEAK])
    assert decontaminated == Counter(CLEAN)
    assert mixed.keys() < decontaminated.keys() and all(
        mixed[i] in (2, 3) for i in range(100, 104)
    )
    assert encoded == mixed
    assert collect_tuples(corpus_pipeline.run(spark, folder)) == collect_tuples(
        results[-1]
    )


def test_interrupted_run_resumes_unless_input_changed(spark, folder, tmp_path):
    input_dir = str(shutil.copytree(folder, tmp_path / "corpus"))
    output_dir = tmp_path / "output"
    with mock.patch.object(token_files, "read_tokens", side_effect=PlannedStop):
        with pytest.raises(PlannedStop):
            corpus_pipeline.run(spark, input_dir, str(output_dir))
    assert (output_dir / "mixing").exists() and not (
        output_dir / "token_shards"
    ).exists()

    with mock.patch.object(ToxicityModel, "fit", side_effect=PlannedStop):
        result_df = corpus_pipeline.run(spark, input_dir, str(output_dir))
    mixed_df = spark.read.parquet(f"{output_dir}/mixing/documents.parquet")
    shards_df = token_files.read_tokens(spark, f"{output_dir}/token_shards/tokens")
    assert collect_tuples(result_df, "doc_id") == collect_tuples(mixed_df, "doc_id")
    assert collect_tuples(result_df.drop("ids_crc32")) == collect_tuples(
        shards_df.drop("ids")
    )

    documents(spark, [(1, "more")]).write.mode("append").parquet(
        f"{input_dir}/documents.parquet"
    )
    for existing_dir in (output_dir, tmp_path):
        with pytest.raises(FileExistsError):
            corpus_pipeline.run(spark, input_dir, str(existing_dir))


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_preserves_columns_for_edge_case_and_empty_input(spark, folder, rows):
    docs_df = documents(spark, rows, clashing=True)
    *filtered_dfs, encoded_df = run_stages(spark, docs_df, folder)
    assert all(df.columns == docs_df.columns for df in filtered_dfs)
    assert encoded_df.count() == filtered_dfs[-1].count() == (9 if rows else 0)
    # Deduplication keeps one of the four blank texts and one of the two duplicate rows.
    distinct_rows = [
        row for index, row in enumerate(rows) if index not in (1, 2, 5, 10)
    ]
    rows_by_stage = [collect_tuples(df, "doc_id", "text") for df in filtered_dfs]
    assert rows_by_stage == [sort_rows(rows), *[sort_rows(distinct_rows)] * 3]
    assert collect_tuples(encoded_df.filter("doc_id = 1"), "n_tokens") == (
        [(1,)] if rows else []
    )
