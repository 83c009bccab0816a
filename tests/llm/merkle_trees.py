"""Pure-Python reference implementation of Merkle trees for verifying manifests."""

import hashlib
from itertools import groupby

from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, frame, make_edge_case_rows


def sha256(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return sha256(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def levels_over(nodes):
    levels = [nodes]
    while len(nodes) > 1:
        nodes = [sha256(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
        levels.append(nodes)
    return levels


def get_sibling_hashes(levels, index):
    return [
        nodes[(index >> height) ^ 1]
        for height, nodes in enumerate(levels)
        if (index >> height) ^ 1 < len(nodes)
    ]


def group_by_lang(rows):
    """Group rows by lang, with each group sorted in leaf order."""

    def sort_key(row):
        doc_id, _, lang, *_ = row
        return (
            lang is not None,
            (lang or "").encode(),
            doc_id is not None,
            doc_id,
            leaf_of(row),
        )

    return [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row[2])
    ]


def build_merkle_forest(leaves_by_group):
    """Map each group index to its tree levels, and -1 to the top tree over the group roots."""
    trees = dict(enumerate(map(levels_over, leaves_by_group)))
    return trees | {-1: levels_over([levels[-1][0] for levels in trees.values()])}


def make_sample_rows():
    """Return groups with sizes near powers of two, plus edge-case rows with and without a lang."""
    group_sizes = {"de": 1, "en": 37, "é": 16, "": 2, "Z": 17, "😀": 3, "\uffff": 4}
    langs = [lang for lang, size in group_sizes.items() for _ in range(size)]
    rows = [(1000 - 7 * i, "web", lang, i, f"text {i}") for i, lang in enumerate(langs)]
    for lang, n_chars in [(None, None), ("fr", 2**63 - 1)]:
        rows += [
            (doc_id, None, lang, n_chars, text)
            for doc_id, text in make_edge_case_rows()
        ]
    return rows


def table(spark, rows):
    column_types = {
        "source": "string",
        "lang": "string",
        "n_chars": "int64",
        "text": "string",
    }
    extra_cols = [
        f"1 AS `{name}`"
        for name in [*CONFLICTING_COLUMN_NAMES, "group", "digest", "leaf", "tree"]
    ]
    return frame(spark, rows, doc_id="int64", **column_types).selectExpr(
        "*", *extra_cols
    )
