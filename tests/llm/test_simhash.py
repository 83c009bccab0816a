import numpy as np
import pytest
import xxhash

from genoframe.llm import queries, simhash
from tests.llm.corpora import (
    ASCII_LOWERCASE_TABLE,
    documents,
    frame,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    words_of,
)
from tests.support.compare import collect_tuples


def reference_fingerprint(text):
    words = words_of((text or "").translate(ASCII_LOWERCASE_TABLE))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def label_connected_components(adjacency):
    labels = np.arange(len(adjacency))
    while (
        (min_labels := np.where(adjacency, labels, len(labels)).min(axis=1)) != labels
    ).any():
        labels = min_labels
    return labels


def assert_links_connect_all_close_values(spark, values):
    links = simhash.spanning_links(
        frame(spark, values[:, None], fingerprint="int64"), 4
    ).collect()
    actual = np.eye(len(values), dtype=bool)
    actual[tuple(np.searchsorted(values, links).T)] = True
    expected = np.bitwise_count((values[:, None] ^ values).view(np.uint64)) <= 4
    assert (
        label_connected_components(actual | actual.T)
        == label_connected_components(expected)
    ).all()


def test_groups_match_all_pairs_reference(spark, delivered):
    ids, texts = zip(
        *collect_tuples(
            queries.read_table(spark, delivered, "documents"), "doc_id", "text"
        )
    )
    fingerprints = np.array([reference_fingerprint(text) for text in texts], np.uint64)
    labels = label_connected_components(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 4
    )
    expected = [
        (i, f"{value:016x}", ids[label])
        for i, value, label in zip(ids, fingerprints, labels)
    ]
    assert len(set(labels)) < len(set(fingerprints))
    assert collect_tuples(queries.simhash_groups(spark, delivered)) == expected


@pytest.mark.parametrize(
    "typical_bucket, chunk_size", [(128, 512), (1e-2, 16), (1e-9, 64)]
)
def test_preserves_connectivity_in_dense_clusters_and_chains(
    spark, monkeypatch, typical_bucket, chunk_size
):
    monkeypatch.setattr(simhash, "TYPICAL_BUCKET", typical_bucket)
    monkeypatch.setattr(simhash, "CHUNK_SIZE", chunk_size)
    rng = np.random.default_rng(1)

    def generate_bitmask(n_bits):
        return (np.int64(1) << rng.choice(64, n_bits, replace=False)).sum()

    cluster = [generate_bitmask(rng.integers(3, 7)) for _ in range(400)]
    chains = np.bitwise_xor.accumulate(
        [generate_bitmask(rng.choice([4, 4, 4, 5, 30])) for _ in range(400)]
    )
    assert_links_connect_all_close_values(spark, np.unique(np.r_[cluster, chains]))


def test_oversized_bucket_is_rebanded_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CHUNK_SIZE", 8)
    # The first band is constant, so all fingerprints share one bucket.
    varying_bits = np.int64(1) << np.array([bit for bit in range(32, 64) if bit % 5])
    values = np.unique(
        np.random.default_rng(2).integers(0, 2, (3000, len(varying_bits)))
        @ varying_bits
    )
    assert_links_connect_all_close_values(spark, values)

    n_shuffled = simhash._assign_tiles(
        frame(spark, values[:, None], fingerprint="int64"), 4
    ).count()
    assert n_shuffled < len(values) ** 2 / simhash.CHUNK_SIZE / 3


def test_groups_and_deduplicates_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (None, generate_text(7, 40)),
        (None, generate_text(6, 40)),
        (11, generate_text(66, 40)),
    ]
    df = documents(spark, rows, clashing=True)
    groups = simhash.near_duplicate_groups(df).collect()
    assert sort_rows(
        (row.doc_id, row.fingerprint % 2**64) for row in groups
    ) == sort_rows((doc_id, reference_fingerprint(text)) for doc_id, text in rows)
    assert {row.component_id for row in groups if row.fingerprint == 0} == {1}
    deduplicated_df = simhash.drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert collect_tuples(deduplicated_df, "doc_id", "text") == sort_rows(
        rows[i] for i in (0, 3, 4, 6, 7, 8, 9, 11, 12)
    )


def test_empty_table(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).count() == 0
