import random

import duckdb
import pytest
import regex

from genoframe.llm import decontamination, queries
from genoframe.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpora import (
    documents,
    frame,
    make_edge_case_rows,
    sort_rows,
    generate_text,
)
from tests.support.compare import assert_same_rows, get_executed_plan, collect_tuples


def benchmark(spark, rows):
    return frame(spark, rows, item_id="int64", text="string")


def words(text):
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def brute_force_matches(rows, items, threshold=0.8):
    """Search every document for each item's word 5-grams, matching shorter items in full."""
    texts = [(doc_id, f" {' '.join(words(text))} ") for doc_id, text in set(rows)]
    matches = []
    for item_id, item_words in ((item_id, words(text)) for item_id, text in set(items)):
        shingles = {
            f" {' '.join(item_words[i : i + 5])} "
            for i in range(max(len(item_words) - 4, 1))
        }
        overlaps = (
            (doc_id, sum(shingle in text for shingle in shingles) / len(shingles))
            for doc_id, text in texts
        )
        matches += [
            (doc_id, item_id, overlap)
            for doc_id, overlap in overlaps
            if item_words and overlap >= threshold
        ]
    return sort_rows(matches)


def test_contamination_query_matches_duckdb_without_python_udfs(spark, delivered):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{delivered}/{name}.parquet'"
        )
    expected = connection.sql(queries.BENCHMARK_CONTAMINATION_SQL).to_arrow_table()
    matches_df = queries.benchmark_contamination(spark, delivered)
    assert expected.num_rows > 0
    assert_same_rows(matches_df.toArrow(), expected)
    assert not regex.search("Python|Arrow|Pandas", get_executed_plan(matches_df))


@pytest.mark.parametrize("threshold", [0.8, 0.5])
def test_edited_items_of_varying_length_match_brute_force(
    spark, as_if_large, threshold
):
    rng = random.Random(1)
    items = [
        (n_words, generate_text(-n_words, n_words))
        for n_words in (5, 6, 9, 14, 20, 36, 70, 300)
    ]
    rows = []
    for doc_id in range(1000, 1200):
        item_words = rng.choice(items)[1].title().split()
        edited = ", ".join(
            "edit" if rng.random() < 0.05 else word for word in item_words
        )
        rows.append(
            (doc_id, f"{generate_text(doc_id, rng.choice([0, 30, 900]))} {edited}")
        )
    expected = brute_force_matches(rows, items, threshold)
    assert 50 < len(expected) < len(rows)
    matches_df = find_contamination(
        documents(spark, rows), benchmark(spark, items), threshold=threshold
    )
    assert collect_tuples(matches_df) == expected


def test_signatures_are_disjoint_with_shared_instruction_and_duplicate_items(spark):
    instruction = generate_text(0, 25)
    items = [(i, f"{instruction} {generate_text(i, 12)}") for i in range(1, 60)]
    items += [(i, items[0][1].replace(" ", " - ", i % 3)) for i in range(60, 90)]
    rows = [
        (i, f"{instruction} {generate_text(i, 40)}") for i in (1, 2, *range(100, 160))
    ]
    benchmark_df = benchmark(spark, items)
    signature_rows = decontamination._build_item_signatures(
        benchmark_df, 5, 0.8
    ).collect()
    hashes = [value for item in signature_rows for value in item.signature]
    assert len(signature_rows) == 59 and len(hashes) == len(set(hashes))
    matches = collect_tuples(find_contamination(documents(spark, rows), benchmark_df))
    assert matches == brute_force_matches(rows, items) and len(matches) == 32


def test_detects_items_with_few_unique_shingles(spark):
    passage = generate_text(0, 40)
    items = [
        (0, passage),
        *((n, f"{passage} {generate_text(n, n)}") for n in range(1, 14)),
    ]
    rows = [
        (1, passage),
        (2, f"{passage} {generate_text(12, 5)}"),
        (3, generate_text(0, 33)),
    ]
    matches = collect_tuples(
        find_contamination(documents(spark, rows), benchmark(spark, items))
    )
    assert matches == brute_force_matches(rows, items) and len(matches) == 22


def test_detects_short_items_in_long_documents(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(decontamination, "SIEVE_WORDS", 2)
    items = list(
        enumerate(["Who wrote Moby Dick?", "wrote Moby Dick", "moby dick", "Ishmael"])
    )
    items.append((4, generate_text(1, 12)))
    quotes = [
        "Who wrote Moby-Dick",
        "who wrote, Dick Moby",
        "she wrote MOBY DICK. Ishmaels",
        "",
    ]
    rows = [
        (i, f"{generate_text(i, 3000)} {quote} {generate_text(-i, 50)}")
        for i, quote in enumerate(quotes)
    ]
    rows += [(4, "Moby Dick"), (5, f"{generate_text(5, 3000)} ishmael")]
    matches = collect_tuples(
        find_contamination(documents(spark, rows), benchmark(spark, items))
    )
    assert matches == brute_force_matches(rows, items)
    assert [
        f"{doc_id}-{item_id}" for doc_id, item_id, _ in matches
    ] == "0-0 0-1 0-2 1-4 2-1 2-2 4-2 5-3".split()


def test_edge_case_rows(spark):
    rows = make_edge_case_rows()
    suffix = " ".join(dict(rows)[-9].split()[-20:])
    items = [
        (1, suffix),
        (1, suffix),
        (None, generate_text(66, 30)),
        (2, generate_text(7, 9)),
        (3, "ONE!"),
    ]
    items += [(4, None), (5, "..."), (6, "ba ba ba ba"), (7, generate_text(5, 40))]
    docs_df = documents(spark, rows, clashing=True)
    benchmark_df = benchmark(spark, items)
    expected = [(None, 2, 1), (-9, 1, 1), (5, 7, 1), (6, None, 1), (10, 3, 1)]
    assert (
        collect_tuples(find_contamination(docs_df, benchmark_df))
        == brute_force_matches(rows, items)
        == expected
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert collect_tuples(clean_df, "doc_id", "text") == sort_rows(
        rows[i] for i in (0, 1, 2, 3, 6, 9, 10)
    )


def test_empty_tables(spark):
    rows = [(1, generate_text(1, 20))]
    assert drop_contaminated(documents(spark, rows), benchmark(spark, [])).count() == 1
    assert find_contamination(documents(spark, []), benchmark(spark, rows)).count() == 0
