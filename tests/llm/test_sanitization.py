"""Tests for PII redaction. All names, addresses and numbers are synthetic test data."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from genoframe.llm import queries, sanitization
from genoframe.llm.identifiers import find_identifiers
from genoframe.llm.sanitization import SanitizationPolicy, revealing_terms, sanitize
from genoframe.operators import groups
from tests.llm.corpora import documents, make_edge_case_rows, sort_rows, generate_text
from tests.support.compare import get_executed_plan, collect_tuples

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a_@.+- (0é😀",
    "1.2",
    ".255",
    ".256",
    ".0007",
    "b@c.d",
    "+1 555",
    "4111111111111111",
]


def reference_spans(text):
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])][::-1]
            luhn_sum = sum(
                int(c) for i, digit in enumerate(digits) for c in str(digit << i % 2)
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 13 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                yield kind, *match.span()


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
@settings(deadline=None, database=None, max_examples=1000)
def test_identifiers_match_reference_regexes(text):
    actual = [
        (kind, *match.span()) for _, kind, match in find_identifiers(pa.array([text]))
    ]
    assert actual == list(reference_spans(text))


def test_long_character_runs_are_scanned_in_linear_time():
    text = f"{'a' * 10**6} {'7' * 10**6} 1.2.3.{'9' * 5000} x@y.z 1.2.3.4"
    assert [match[0] for _, _, match in find_identifiers(pa.array([text]))] == [
        "x@y.z",
        "1.2.3.4",
    ]


def make_background_docs():
    return [
        (i, f"write to or call {generate_text(i, 50)} at example org")
        for i in range(100, 130)
    ]


@pytest.mark.parametrize("min_texts, seen_once", [(1, "[REDACTED]"), (2, "Zanzibar")])
def test_redacts_revealing_terms_in_all_documents(
    spark, as_if_large, monkeypatch, min_texts, seen_once
):
    monkeypatch.setattr(sanitization, "SIEVE_BITS", 64)
    prefixes = ["write to", "call", "to or", "write", "at"]
    rows = [
        (i, f"{prefix} Quillfeather at q7@example.org")
        for i, prefix in enumerate(prefixes)
    ]
    rows += [
        (10, "😀 QUILLFEATHER, at or to"),
        *[(11, "call Zanzibar at +1 (555) 010-9999")] * 9,
    ]
    rows += [(12, "call or write 10.0.0.1")] * 300
    docs_df = documents(spark, rows + make_background_docs())
    policy = SanitizationPolicy(max_disclosure=0.9, min_texts=min_texts)
    result = {row.doc_id: row for row in sanitize(docs_df, policy).collect()}
    assert result[1].text == "call [REDACTED] at [EMAIL]"
    assert result[1].spans == [("email", 21, 35), ("term", 5, 17)]
    assert result[10][1:] == ("😀 [REDACTED], at or to", [("term", 2, 14)])
    assert result[11].text == f"call {seen_once} at [PHONE]"
    assert all(
        result[doc_id][1:] == (text, []) for doc_id, text in make_background_docs()
    )


def test_redacts_name_in_shared_signature_and_standalone_mentions(spark):
    signature = "write to Quillfeather at q7@example.org"
    signature_rows = [(i, f"{generate_text(i, 60)} {signature}") for i in range(1000)]
    background_rows = [
        (i, f"write to or call {generate_text(i, 60)} at example org")
        for i in range(1000, 2000)
    ]
    docs_df = documents(
        spark, [*signature_rows, *background_rows, (-1, "call Quillfeather")]
    )
    result = dict(collect_tuples(sanitize(docs_df), "doc_id", "text"))
    assert result[-1] == "call [REDACTED]"
    assert all(
        result[doc_id].endswith("write to [REDACTED] at [EMAIL]")
        for doc_id, _ in signature_rows
    )


def reference_term_spans(texts, window=20):
    """Yield each text's redacted term spans under the production policy, using brute-force counts."""
    occurrences = []
    for text in set(texts):
        terms, nearby_entities = list(re.finditer(r"\w+", text)), defaultdict(set)
        for _, start, end in reference_spans(text):
            overlap_indices = [
                i for i, t in enumerate(terms) if t.start() < end and t.end() > start
            ]
            for i in range(
                overlap_indices[0] - window, overlap_indices[-1] + window + 1
            ):
                nearby_entities[i].add(text[start:end].lower())
        occurrences += [
            (term[0].lower(), nearby_entities[i]) for i, term in enumerate(terms)
        ]
    raw_counts = defaultdict(Counter)
    weighted_counts = defaultdict(Counter)
    for term, entities in occurrences:
        for key in (term, None):
            raw_counts[key].update(entities)
            weighted_counts[key].update(
                {entity: Fraction(1, len(entities)) for entity in entities}
            )

    def is_revealing(term, term_count):
        top_entities = sorted(
            raw_counts[term],
            key=lambda e: (-raw_counts[term][e], -weighted_counts[term][e]),
        )[:8]
        candidates = [(raw_counts, [e]) for e in top_entities] + [
            (weighted_counts, top_entities[: n + 1]) for n in range(len(top_entities))
        ]
        totals = (
            [sum(counts[key][e] for e in group) for key in (term, None)]
            for counts, group in candidates
        )
        probabilities = (
            (joint / term_count, marginal / (len(occurrences) + 1))
            for joint, marginal in totals
        )
        return any(
            p > 0.5 and math.log(p / q) / -math.log(q) >= 0.95 for p, q in probabilities
        )

    terms_to_redact = {
        t
        for t, term_count in Counter(t for t, _ in occurrences).items()
        if is_revealing(t, term_count)
    }
    for text in texts:
        term_spans = (
            m.span()
            for m in re.finditer(r"\w+", text)
            if m[0].lower() in terms_to_redact
        )
        identifier_spans = list(reference_spans(text))
        yield [
            (a, b)
            for a, b in term_spans
            if not any(a < end and b > s for _, s, end in identifier_spans)
        ]


def test_redacts_names_linked_to_few_identifiers_and_keeps_common_words(spark):
    identifiers_by_name = {
        "Quillfeather": ["home@example.org", "work@example.org"],
        "Marrowgate": ["a@example.org", "b@example.org +1 555 010 9999", "10.0.0.7"],
        "helpdesk": [f"10.1.0.{n}" for n in range(30)],
    }
    signatures = [
        f"{name} {ids[i % len(ids)]}"
        for name, ids in identifiers_by_name.items()
        for i in range(30)
    ]
    texts = [
        f"{generate_text(i, 60)} write to {signature}"
        for i, signature in enumerate(signatures)
    ]
    texts += [f"write to {generate_text(i, 60)}" for i in range(100, 400)] + [
        "to Quillfeather"
    ]
    rows = sorted(sanitize(documents(spark, list(enumerate(texts)))).collect())
    sanitized_text = " ".join(row.text for row in rows)
    assert "Quillfeather" not in sanitized_text and "Marrowgate" not in sanitized_text
    assert (sanitized_text.count("helpdesk"), sanitized_text.count("write to")) == (
        30,
        390,
    )
    term_spans = [
        [span[1:] for span in row.spans if span.kind == "term"] for row in rows
    ]
    assert term_spans == list(reference_term_spans(texts))


@pytest.mark.parametrize("copied", ["call Zanzibar at 10.0.0.1", "write to Zanzibar"])
def test_duplicate_texts_do_not_affect_disclosure(spark, as_if_large, copied):
    def compute_disclosures(rows):
        terms_df = revealing_terms(
            documents(spark, rows), SanitizationPolicy(max_disclosure=0.1, min_share=0)
        )
        return dict(collect_tuples(terms_df, "term", "disclosure"))

    rows = [
        (1, "call Zanzibar at 10.0.0.1"),
        (2, "write to Zanzibar"),
        *make_background_docs(),
    ]
    duplicates = [(i % 5, copied) for i in range(40)]
    assert compute_disclosures(rows + duplicates) == pytest.approx(
        compute_disclosures(rows)
    )


def test_disclosure_is_mutual_information_over_information_content(spark):
    texts = [
        "hiv rash",
        "rash hiv",
        "rash alone",
        "ten other terms that make up the rest of it",
    ]
    policy = SanitizationPolicy(max_disclosure=0.1, protected_terms=["HIV"])
    terms_df = revealing_terms(documents(spark, list(enumerate(texts))), policy)
    prior = 4 / (16 + 1)
    expected = [math.log((2 / 3) / prior) / -math.log(prior), 1]
    assert [
        value for (value,) in collect_tuples(terms_df, "disclosure")
    ] == pytest.approx(expected)


def test_replaces_terms_with_nearest_safe_generalisation(spark):
    texts = [
        "call HIV or zidovudine",
        "zidovudine to HIV",
        "a drug or drug for illness, illness",
    ]
    hypernyms = {
        "zidovudine": "antiretroviral",
        "antiretroviral": "drug",
        "hiv": "illness",
    }
    docs_df = documents(spark, [*enumerate(texts), *make_background_docs()])
    result = collect_tuples(
        sanitize(
            docs_df, SanitizationPolicy(protected_terms=["HIV"], broader=hypernyms)
        )
    )
    assert [row[1] for row in result[:3]] == [
        "call illness or drug",
        "drug to illness",
        texts[2],
    ]


def test_single_document_edits_above_row_limit_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(groups, "BROADCAST_ROWS", 100)
    result_df = sanitize(
        documents(spark, [(1, "HIV " * 101)]),
        SanitizationPolicy(protected_terms=["HIV"]),
    )
    assert "Broadcast" not in get_executed_plan(result_df)
    assert result_df.first().text == "[REDACTED] " * 101


def test_edge_case_rows_and_overlapping_identifiers(spark):
    long_text = generate_text(9, 120_000)
    pii_cases = {
        (None, "+4222222222222"): "[PHONE]",
        (6, f"{long_text} 10.0.0.1"): f"{long_text} [IP]",
    }
    result_df = sanitize(
        documents(
            spark, [*make_edge_case_rows(long_words=9), *pii_cases], clashing=True
        )
    )
    expected = [
        (doc_id, text or "") for doc_id, text in make_edge_case_rows(long_words=9)
    ]
    expected += [(doc_id, text) for (doc_id, _), text in pii_cases.items()]
    assert collect_tuples(result_df, "doc_id", "text") == sort_rows(expected)
    assert sanitize(documents(spark, [])).collect() == []


def test_sanitization_query_matches_reference_spans(spark, delivered):
    texts = dict(
        collect_tuples(
            queries.read_table(spark, delivered, "documents"), "doc_id", "text"
        )
    )
    result = queries.sanitize_personal_data(spark, delivered).collect()
    assert len(result) == len(texts)
    for row in result:
        spans = list(reference_spans(texts[row.doc_id]))
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in PATTERNS
        ]
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row.spans.startswith(serialized_spans)
