import pytest
from pyspark.sql import functions as F

from genoframe.llm.manifests import Manifest, fold
from tests.llm.corpora import frame
from tests.llm.merkle_trees import (
    build_merkle_forest,
    group_by_lang,
    leaf_of,
    sha256,
    get_sibling_hashes,
    table,
    make_sample_rows,
)
from tests.support.compare import get_executed_plan, collect_tuples

ROWS = make_sample_rows()
LEAVES = [list(map(leaf_of, lang_rows)) for lang_rows in group_by_lang(ROWS)]


def get_expected_nodes(leaves):
    return {
        (tree, level, index, digest)
        for tree, levels in build_merkle_forest(leaves).items()
        for level, nodes in enumerate(levels)
        for index, digest in enumerate(nodes)
        if (tree, level) != (-1, 0)
    }


def replace_leaf(tree, position, leaf):
    leaves = [list(tree_leaves) for tree_leaves in LEAVES]
    leaves[tree][position] = leaf
    return leaves


@pytest.fixture(scope="module", params=[2, 10], ids=["five tiers", "two tiers"])
def manifest(spark, tmp_path_factory, request):
    path = str(tmp_path_factory.mktemp("manifest"))
    Manifest.write(table(spark, ROWS), path, block_levels=request.param)
    return Manifest(spark, path)


def test_nodes_and_proofs_match_reference_merkle_trees(manifest):
    trees = build_merkle_forest(LEAVES)
    root = trees[-1][-1][0]
    assert manifest.root() == root
    assert collect_tuples(manifest.nodes()) == sorted(get_expected_nodes(LEAVES))
    proofs = manifest.proofs().withColumn("folded", fold("leaf", "proof")).collect()
    assert len({(row.tree, row.position) for row in proofs}) == len(proofs) == len(ROWS)
    rows_by_tree = group_by_lang(ROWS)
    for row in proofs:
        levels = trees[row.tree]
        assert (row.doc_id, row.leaf) == (
            rows_by_tree[row.tree][row.position][0],
            levels[0][row.position],
        )
        assert (row.subroot, row.root, row.folded) == (levels[-1][0], root, root)
        expected = get_sibling_hashes(levels, row.position) + get_sibling_hashes(
            trees[-1], row.tree
        )
        assert [step.sibling for step in row.proof if step.sibling] == expected


def test_branch_copies_only_changed_nodes(spark, manifest, as_if_large):
    changes = [
        (leaf, sha256(leaf, edit))
        for tree_leaves in LEAVES
        for leaf in tree_leaves
        for edit in "ab"
    ]
    changes += [("unknown", "x"), (None, "x"), (LEAVES[0][0], None)]
    revisions_df = frame(spark, changes, leaf="string", new_leaf="string")
    versions_df = Manifest(spark, manifest.path).branch(revisions_df)
    rows = versions_df.collect()
    original_nodes = get_expected_nodes(LEAVES)
    assert len(rows) == 2 * len(ROWS) and "Broadcast" not in get_executed_plan(
        versions_df
    )
    for row in rows:
        leaves = replace_leaf(row.tree, row.position, row.new_leaf)
        assert sorted(row.copies) == sorted(get_expected_nodes(leaves) - original_nodes)
        assert row.root == build_merkle_forest(leaves)[-1][-1][0]


def test_branch_shares_unchanged_nodes_without_modifying_manifest(spark, manifest):
    changes = [(LEAVES[4][36], "new"), (LEAVES[4][0], "other")]
    versions_df = manifest.branch(
        frame(spark, changes, leaf="string", new_leaf="string")
    )
    nodes_df = manifest.nodes(versions_df.filter(F.col("new_leaf") == "new"))
    assert collect_tuples(nodes_df) == sorted(
        get_expected_nodes(replace_leaf(4, 36, "new"))
    )
    assert collect_tuples(manifest.nodes()) == sorted(get_expected_nodes(LEAVES))
    with pytest.raises(ValueError, match="one row"):
        manifest.nodes(versions_df)


def test_audit_reports_altered_missing_and_added_rows(spark, manifest):
    assert manifest.audit(table(spark, ROWS[::-1])).isEmpty()
    original, deleted, duplicated = ROWS[1:4]
    updated = (*original[:4], "another text")
    inserted = (5000, None, None, None, None)
    rows = [
        row for row in ROWS if row not in (original, deleted) and row[0] is not None
    ]
    rows.remove(next(row for row in rows if row[0] == 5))
    report_df = manifest.audit(table(spark, [*rows, updated, duplicated, inserted]))
    assert collect_tuples(report_df, "doc_id", "status", "n_missing", "n_added") == [
        (None, "missing", 6, 0),
        (5, "missing", 1, 0),
        (duplicated[0], "added", 0, 1),
        (deleted[0], "missing", 1, 0),
        (original[0], "altered", 1, 1),
        (5000, "added", 0, 1),
    ]
    (version,) = manifest.branch(report_df).collect()
    updated_leaves = [
        [leaf_of(updated if row == original else row) for row in lang_rows]
        for lang_rows in group_by_lang(ROWS)
    ]
    assert (version.doc_id, version.root) == (
        original[0],
        build_merkle_forest(updated_leaves)[-1][-1][0],
    )


def test_single_row_root_equals_leaf_and_empty_manifest_has_no_root(spark, tmp_path):
    single_row_manifest = Manifest.write(table(spark, ROWS[:1]), f"{tmp_path}/lone")
    leaf = leaf_of(ROWS[0])
    assert collect_tuples(
        single_row_manifest.proofs(), "leaf", "subroot", "root", "proof"
    ) == [(leaf, leaf, leaf, [])]
    empty_manifest = Manifest.write(table(spark, []), f"{tmp_path}/empty")
    assert (
        empty_manifest.root() is None
        and empty_manifest.proofs().isEmpty()
        and empty_manifest.nodes().isEmpty()
    )
    assert collect_tuples(single_row_manifest.audit(table(spark, [])), "status") == [
        ("missing",)
    ]
    assert collect_tuples(empty_manifest.audit(table(spark, ROWS[:1])), "status") == [
        ("added",)
    ]
    with pytest.raises(FileExistsError):
        Manifest.write(table(spark, []), single_row_manifest.path)
    with pytest.raises(FileNotFoundError):
        Manifest(spark, str(tmp_path)).root()
