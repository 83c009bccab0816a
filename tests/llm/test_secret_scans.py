"""All credentials in this module are synthetic test data."""

import hashlib
import random
import re
import string

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from genoframe.llm import queries
from genoframe.llm.credentials import find_candidates
from genoframe.llm.secret_scans import OwnershipRules, SecretScan, redact_secrets
from tests.llm.corpora import (
    documents,
    frame,
    make_edge_case_rows,
    sort_rows,
    generate_text,
)
from tests.support.compare import collect_tuples

PATTERNS = {
    "assign": r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
    r"([A-Za-z0-9+/_.=-]+)",
    "access": r"AKIA[A-Z0-9]+",
    "hex": r"[0-9a-f]+",
}
MIN_LENGTHS = {"assign": 12, "access": 18, "hex": 16}
FRAGMENTS = [
    *"=: \"'.é😀Z\n",
    *"Token to\u212aen secret API_key AKIA 0123456 abcdef".split(),
]


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[match.lastindex or 0]) >= MIN_LENGTHS[kind]
    ]
    return sorted(spans, key=lambda span: span[1])


def generate_secret(seed):
    return "".join(
        random.Random(seed).choices(string.ascii_letters + string.digits * 2, k=32)
    )


def scan(spark, rows, **rules):
    indexed_rows = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    df = frame(
        spark, indexed_rows, doc_id="int64", user="string", repo="string", text="string"
    )
    return SecretScan.of(df, F.col("user"), F.col("repo"), OwnershipRules(**rules))


def collect_verdicts(secret_scan):
    return [
        [(s.kind, s.verdict) for s in spans]
        for _, spans in collect_tuples(secret_scan.spans())
    ]


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
@settings(deadline=None, database=None, max_examples=1000)
def test_pattern_candidates_match_reference_regexes(text):
    actual = [
        c[:3]
        for _, candidates in find_candidates(pa.array([text]))
        for c in candidates
        if c.kind in MIN_LENGTHS
    ]
    assert sorted(actual, key=lambda span: span[1]) == reference_spans(text)


def test_short_values_are_not_rescanned_and_long_runs_scan_in_linear_time():
    text = (
        f"token:secret: zzzzyyyyxxxxw token{' ' * 10**6} {'g' * 10**6} {'AKIA' * 10**5}"
    )
    ((_, candidates),) = find_candidates(pa.array([text]))
    assert [candidate[:3] for candidate in candidates] == reference_spans(text) and len(
        candidates
    ) == 1


def test_ownership_separates_examples_from_live_credentials(spark, as_if_large):
    tutorial, personal, forked = (
        f'api_key = "{generate_secret(seed)}"' for seed in range(3)
    )
    rows = [(f"user{i % 3}", f"repo{i // 3}", tutorial) for i in range(6)]
    rows += [("ada", f"repo{i % 20}", personal) for i in range(40)]
    rows += [
        ("ada", "tool", forked),
        ("bo", "tool", forked),
        ("bo", "x", "token=" + "0" * 12),
    ]
    secret_scan = scan(spark, rows)
    assert collect_tuples(
        secret_scan.ownership, "verdict", "n_owners", "n_repositories", "n_matches"
    ) == [
        ("example", 3, 6, 6),
        ("filler", 1, 1, 1),
        ("live", 1, 20, 40),
        ("shared", 2, 2, 2),
    ]
    verdicts = ["example"] * 6 + ["live"] * 40 + ["shared", "shared", "filler"]
    assert collect_verdicts(secret_scan) == [
        [("assign", verdict)] for verdict in verdicts
    ]
    assert collect_tuples(secret_scan.rotation_list().drop("secret")) == [
        ("ada", "live", 20, 6),
        ("ada", "shared", 1, 46),
        ("bo", "shared", 1, 47),
    ]


def test_opaque_tokens_are_reported_only_with_corpus_evidence(spark):
    rows = [
        ("ada", "a", f"Authorization: Bearer {generate_secret(1)}"),
        ("ada", "a", "the password: correct7horse9."),
        ("ada", "b", "log in with correct7horse9"),
        (
            "ada",
            "b",
            "utf8StringBuilderFactory2 release-2024-candidate1 staple7battery9",
        ),
        *((f"user{i}", "copy", f"checksum {generate_secret(2)}") for i in range(5)),
    ]
    live_verdicts = [[(kind, "live")] for kind in ("opaque", "assign", "opaque")]
    assert collect_verdicts(scan(spark, rows)) == live_verdicts + [[]] * 6


@pytest.mark.parametrize("key", [b"", b"private"])
def test_counts_match_reference_and_plaintext_secrets_are_not_stored(spark, key):
    rng = random.Random(1)
    values = [generate_secret(seed) for seed in range(30)]
    rows = [
        (rng.choice([None, *"abcd"]), rng.choice([None, *"xy"]), f"secret={value}")
        for value in rng.choices(values, [1 / (1 + i) ** 1.5 for i in range(30)], k=200)
    ]
    matches_per_secret = [
        [row[:2] for row in rows if value in row[2]] for value in values
    ]
    expected = [
        (len(dict(matches)), len(set(matches)), len(matches))
        for matches in matches_per_secret
        if matches
    ]
    secret_scan = scan(spark, rows, key=key)
    assert collect_tuples(
        secret_scan.ownership, "n_owners", "n_repositories", "n_matches"
    ) == sorted(expected)
    stored = str(secret_scan.rows.collect() + secret_scan.findings().collect())
    assert not any(value in stored for value in values)


def test_edge_case_rows(spark):
    leak = f"😀 {generate_text(1, 120_000)} TOKEN='{'0f1e2d3c' * 3}' AKIA{generate_secret(1).upper()}"
    rows = [*make_edge_case_rows(), (None, leak), (6, leak), (6, leak)]
    df = documents(spark, rows, clashing=True).withColumns(
        {"owner": F.lit(1), "kind": F.lit(1)}
    )
    actual = SecretScan.of(df, F.col("source"), F.col("doc_id")).spans().collect()
    expected = sort_rows((doc_id, reference_spans(text)) for doc_id, text in rows)
    assert (
        sort_rows((row.doc_id, [span[:3] for span in row.spans]) for row in actual)
        == expected
    )
    assert {span.verdict for row in actual for span in row.spans} == {"live"}
    assert scan(spark, []).spans().collect() == []


def test_redacts_only_exposed_secrets(spark):
    long_text = generate_text(1, 120_000)
    tutorial = f"api_key = {generate_secret(0)}"
    redactions = {
        f"😀 token={'0f1e2d3c' * 3} é AKIA{generate_secret(1).upper()}": "😀 [secret] é [secret]",
        f"{generate_secret(2)} {long_text} {generate_secret(2)}!": f"[secret] {long_text} [secret]!",
    }
    rows = [(*row, None) for row in make_edge_case_rows(500)]
    rows += [(20 + i, tutorial, f"user{i}") for i in range(5)]
    rows += [(doc_id, text, "ada") for text in redactions for doc_id in (6, 6, None)]
    df = documents(spark, rows, clashing=True)
    ownership_columns = (F.col("source"), F.col("doc_id"))
    result = redact_secrets(df, *ownership_columns)
    assert result.columns == df.columns
    expected = [
        (doc_id, redactions.get(text, text), source) for doc_id, text, source in rows
    ]
    assert sort_rows(row[:3] for row in result.collect()) == sort_rows(expected)
    assert redact_secrets(documents(spark, []), *ownership_columns).collect() == []


def test_secret_findings_query_matches_reference(spark, delivered):
    texts = dict(
        collect_tuples(
            queries.read_table(spark, delivered, "documents"), "doc_id", "text"
        )
    )
    result = queries.secret_findings(spark, delivered).collect()
    assert len(result) == len(texts) and sum(row.n_live for row in result) > 0
    for row in result:
        spans = reference_spans(texts[row.doc_id])
        formatted_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert list(row[1:4]) == [
            sum(span[0] == kind for span in spans) for kind in PATTERNS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert (
            re.findall(r"(?:assign|access|hex):\d+:\d+", row.spans) == formatted_spans
        )
