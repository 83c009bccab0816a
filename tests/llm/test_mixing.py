from collections import Counter

import pytest

from genoframe.llm import queries
from genoframe.llm.mixing import Mixture, cyclic_weights
from tests.llm.corpora import (
    documents,
    frame,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    words_of,
)
from tests.support.compare import collect_tuples


def weights(spark, **source_weights):
    return frame(spark, list(source_weights.items()), source="string", weight="double")


def corpus(spark, **n_documents):
    sources = [source for source, n in n_documents.items() for _ in range(n)]
    return documents(
        spark, [(i, generate_text(i, 10), source) for i, source in enumerate(sources)]
    )


def test_targets_match_bisection_and_copies_match_sequential_sampling(spark):
    source_weights = {"a": 9.0, "b": 4.0, "c": 1.0, "d": 0.5}
    rows = [
        (i, generate_text(i, 1 + i * i % 37), "abbbcccccccccddddddddddd"[i % 24])
        for i in range(240)
    ]
    mixture = Mixture.plan(
        documents(spark, rows), weights(spark, **source_weights), max_epochs=2.5
    )
    ordered_rows = mixture.sizes.orderBy("draw").collect()
    sizes = {
        source: sum(len(words_of(r[1])) for r in rows if r[2] == source)
        for source in source_weights
    }
    low, high = 0, 1e6
    for _ in range(100):
        scale = (low + high) / 2
        targets = {
            source: min(2.5 * sizes[source], scale * source_weights[source])
            for source in source_weights
        }
        low, high = (
            (scale, high)
            if sum(targets.values()) < sum(sizes.values())
            else (low, scale)
        )
    expected = []
    for source, target in targets.items():
        epochs, remaining = divmod(target, sizes[source])
        for row in (row for row in ordered_rows if row.source == source):
            expected.append(
                (
                    row.doc_id,
                    pytest.approx(target),
                    epochs + (2 * remaining >= row.size),
                )
            )
            remaining -= row.size
    assert collect_tuples(mixture.account(), "doc_id", "target", "copies") == sorted(
        expected
    )


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    docs_df = corpus(spark, a=2, b=10, c=30, d=48, unweighted=10)
    mixture = Mixture.plan(docs_df, weights(spark, a=1, b=1, c=1, d=1, absent=9))
    # Targets start at 250 words. Capping a at 60 raises the others to 313, which exceeds b's cap.
    targets = [("a", 60), ("b", 300), ("c", 320), ("d", 320), ("unweighted", 0)]
    assert collect_tuples(mixture.sources, "source", "target") == targets
    mixed_rows = mixture.apply(docs_df).collect()
    assert Counter(row.source for row in mixed_rows) == {
        "a": 6,
        "b": 30,
        "c": 32,
        "d": 32,
    }
    assert set(
        Counter(row.doc_id for row in mixed_rows if row.source == "c").values()
    ) == {1, 2}


def test_targets_are_capped_at_max_epochs(spark):
    mixture = Mixture.plan(
        corpus(spark, a=2, b=4), weights(spark, a=1, b=1), 9, max_epochs=1.5
    )
    assert collect_tuples(mixture.sources, "source", "target") == [("a", 30), ("b", 60)]


def test_sampling_depends_on_seed_not_partitioning(spark):
    docs_df = corpus(spark, a=60)
    weights_df = weights(spark, a=1)
    baseline, repartitioned, reseeded = (
        collect_tuples(Mixture.plan(df, weights_df, share=0.5, seed=seed).account())
        for df, seed in [(docs_df, 1), (docs_df.repartition(5), 1), (docs_df, 2)]
    )
    assert baseline == repartitioned != reseeded


def test_weights_cycle_by_code_point_with_null_last(spark):
    docs_df = documents(
        spark, [(1, "", source) for source in ("b", None, "B", "a10", "a9", "b")]
    )
    expected = [(None, 2), ("B", 1), ("a10", 2), ("a9", 3), ("b", 1)]
    assert collect_tuples(cyclic_weights(docs_df, (1, 2, 3))) == expected


def test_source_mix_totals_are_within_half_a_document_of_targets(spark, delivered):
    sources_df = queries.read_table(spark, delivered, "documents").select(
        "doc_id", "source"
    )
    mix_pdf = queries.source_mix(spark, delivered).join(sources_df, "doc_id").toPandas()
    assert (mix_pdf.taken <= 3 * mix_pdf["size"]).all()
    assert mix_pdf.groupby("source").target.first().sum() == pytest.approx(
        mix_pdf["size"].sum()
    )
    for _, source_pdf in mix_pdf.groupby("source"):
        assert (
            abs(source_pdf.taken.sum() - source_pdf.target.iloc[0])
            <= source_pdf["size"].max() / 2
        )


def test_edge_case_rows(spark):
    rows = [
        (*row, "blank" if not words_of(row[1]) else None)
        for row in make_edge_case_rows()
    ]
    rows += [(20, "tied words", "small")] * 2
    docs_df = documents(spark, rows, clashing=True)
    mixture = queries.production_mixture(docs_df)
    allocations = mixture.account().collect()
    mixed_df = mixture.apply(docs_df)
    expected_sizes = [(doc_id, len(words_of(text))) for doc_id, text, _ in rows]
    assert sort_rows((row.doc_id, row.size) for row in allocations) == sort_rows(
        expected_sizes
    )
    assert [row.copies for row in allocations if row.doc_id == 20] == [3, 3]
    assert {(row.target, row.copies) for row in allocations if not row.size} == {(0, 0)}
    assert mixed_df.columns == docs_df.columns
    expected_ids = [[row.doc_id] for row in allocations for _ in range(row.copies)]
    assert collect_tuples(mixed_df, "doc_id") == sort_rows(expected_ids)


def test_empty_table(spark):
    assert queries.production_mixture(documents(spark, [])).account().collect() == []
