"""Synthetic text and small DataFrames for testing the corpus operators."""

import random
import re

import pyarrow as pa

SYLLABLES = "ba ko mi ter sun él ra vo ni ß da lu pe gor añ thi".split()
ASCII_LOWERCASE_TABLE = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row key score size fingerprint draw words component_id target spans _ a.b".split()
)


def generate_text(seed, n_words):
    """Generate reproducible sentences of random synthetic words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_rows(long_words=120_000):
    """Return (doc_id, text) rows with nulls, blanks, duplicates, a reused ID and a long text."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\v\f"),
        (4, "Ünï\u00a0Code İ 😀 e\u0301 \x00 \x1c end"),
        (5, generate_text(5, 40)),
        (5, generate_text(5, 40)),
        (6, generate_text(6, 40)),
        (6, generate_text(66, 40)),
        (None, generate_text(7, 40)),
        (None, generate_text(8, 40)),
        (None, None),
        (-9, generate_text(9, long_words)),
        (10, "One"),
    ]


def frame(spark, rows, **column_types):
    columns = [
        pa.array([row[i] for row in rows], dtype)
        for i, dtype in enumerate(column_types.values())
    ]
    return spark.createDataFrame(pa.table(columns, list(column_types)))


def documents(spark, rows, clashing=False):
    """Build a DataFrame from (doc_id, text[, source]) rows; `clashing` adds conflicting columns."""
    rows = [(*row, None)[:3] for row in rows]
    df = frame(spark, rows, doc_id="int64", text="string", source="string")
    extra_cols = (
        f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES if clashing
    )
    return df.selectExpr("*", *extra_cols)


def sort_rows(rows):
    """Return rows as tuples, sorted in the same order as `tests.support.compare.collect_tuples`."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
