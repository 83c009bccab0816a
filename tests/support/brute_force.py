"""Brute-force reference implementations of population analyses, using loops and dense matrices."""

import re
from collections import defaultdict
from functools import cache
from itertools import product

import numpy as np

from tests.support.rows import load


@cache
def variants(data_dir, *sets, table="variant_records"):
    """Load the given sets' records on valid contigs, adding `contig` and `site` keys."""
    rows = []
    for row in load(data_dir, table):
        match = re.fullmatch(r"[a-z]*([0-9]*)", row["reference_name"])
        if match and (not sets or row["variant_set_id"] in sets):
            alleles = (row["reference_bases"] or "", *(row["alternate_bases"] or []))
            site = (match[1], row["start_pos"], row["end_pos"], alleles)
            rows.append({**row, "contig": match[1], "site": site})
    return rows


def samples(data_dir, *sets, table="callsets"):
    rows = load(data_dir, table)
    return sorted(
        row["callset_id"] for row in rows if not sets or row["variant_set_id"] in sets
    )


def distinct(rows):
    return list({row["variant_id"]: row for row in rows}.values())


def carriers(row, predicate=lambda allele: allele > 0):
    calls = row["calls"] or []
    return [
        call["callset_id"]
        for call in calls
        if any(map(predicate, call["genotype"] or []))
    ]


def is_common(row):
    values = dict(row["info"] or []).get("AF") or ["."]
    is_number = re.fullmatch(r" *(\d+\.?\d*|\.\d+)(e-?\d+)? *", values[0])
    return bool(is_number) and np.float32(values[0]) >= np.float32(0.05)


def group_by_site(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row["site"]].append(row)
    return groups


def pooled(rows):
    return [sample for row in rows for sample in carriers(row)]


def join_carrier_lists(left, right):
    right_by_site = group_by_site(right)
    return [
        pooled(match)
        for site, rows in group_by_site(left).items()
        for match in product(rows, right_by_site.get(site, []))
    ]


def carrier_matrix(carrier_lists, ids):
    """Build a matrix of occurrence counts with one row per list and one column per sample ID."""
    col_index = {sample: index for index, sample in enumerate(ids)}
    matrix = np.zeros((len(carrier_lists), len(ids)))
    for row, carrier_ids in zip(matrix, carrier_lists):
        np.add.at(
            row, [col_index[sample] for sample in carrier_ids if sample in col_index], 1
        )
    return matrix


def presence_matrix(rows, ids):
    """Build a binary carrier matrix with one row per distinct record."""
    return carrier_matrix([set(carriers(row)) for row in distinct(rows)], ids)


def site_matrix(rows, ids):
    """Build a binary carrier matrix with one row per site."""
    return carrier_matrix(
        [set(pooled(group)) for group in group_by_site(rows).values()], ids
    )


def compute_eigendecomposition(matrix):
    """Decompose the double-centred similarity matrix.

    Return the eigenvalues in descending order and their sign-normalised eigenvectors.
    """
    centred = matrix - matrix.mean(axis=1, keepdims=True)
    values, vectors = np.linalg.eigh(centred.T @ centred)
    max_rows = np.abs(vectors).round(9).argmax(axis=0)
    return (
        values[::-1],
        (vectors * np.sign(vectors[max_rows, range(len(max_rows))]))[:, ::-1],
    )
