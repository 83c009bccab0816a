"""Dataset manifests stored as persistent Merkle trees (Merkle 1987; Driscoll et al. 1989).

Every row is a leaf. A group's leaves, ordered by doc_id, form a binary tree: each adjacent pair of
nodes, or an unpaired last node, is replaced by the SHA-256 of its hex digests until one node is
left. That node is the group's subroot. The subroots, in group order, are hashed into the root in
the same way.

Trees are stored in tiers of aligned blocks. A block is one row holding a few levels over a bounded
range of nodes, and its root (`top`) is a node in the next tier, so groups can be of any size.

Stored nodes are immutable. Revising a leaf creates a version by path copying: only its ancestors
are copied, one tier at a time, and all other nodes are shared. Each version is processed as its own
row, so versions are never grouped together even though they all pass through the root block.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genoframe.operators.groups import (
    join_group_aggregate,
    add_row_index,
    hint_join_by_size,
)
from genoframe.sources.folders import Folder, stored

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# Id of the tree built over the group subroots. Per-group trees are numbered from 0.
TOP_TREE = -1

_BLOCK_SCHEMA = """tree long, level int, first long, doc_ids array<long>, levels array<array<string>>,
    above struct<tree: long, size: long, level: int, index: long>"""

# Block rows are large, so readers need Parquet row groups that contain only a few of them.
_ROW_GROUP_BYTES = 8 << 20


def leaf_digest(fields: Sequence[Column | str] = FIELDS) -> Column:
    """Return the SHA-256 of a row's fields, each encoded as `<n_bytes>:<text>`, or `-` if null."""

    def encode_field(field: Column | str) -> Column:
        value = (F.col(field) if isinstance(field, str) else field).cast("string")
        return F.coalesce(
            F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-")
        )

    return _digest(*map(encode_field, fields))


def fold(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the Merkle root from a leaf and its proof, without reading the manifest."""
    return F.aggregate(proof, leaf, _parent_digest)


@dataclass(frozen=True)
class Manifest:
    """A Merkle manifest stored in a folder of block tiers. Nodes are keyed by (tree, level, index)."""

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        path: str,
        fields: Sequence[str] = FIELDS,
        group: str = "lang",
        block_levels: int = 10,
    ) -> "Manifest":
        """Write the manifest of all rows to a new folder, in blocks of 2**block_levels nodes.

        Null groups and ids sort first. Rows sharing a doc_id are ordered by digest, and each
        duplicate row gets its own leaf. Null and empty text hash differently. Empty input has no root.
        """
        if block_levels < 1:
            raise ValueError("a block needs at least one level")
        leaves = documents.select(
            F.col(group).alias("group"),
            F.col("doc_id").cast("long"),
            leaf_digest(fields).alias("digest"),
        )
        nodes, n_trees, max_tree_size = _assign_leaf_positions(stored(leaves, "leaves"))
        n_lower, n_upper = (
            _count_tiers(size, block_levels) for size in (max_tree_size, n_trees)
        )
        spark = documents.sparkSession
        with Folder(spark, path).publishing() as folder:
            for tier in range(n_lower + n_upper):
                tier_path = (folder / f"tier-{tier:02d}").path
                blocks = _hash_blocks(
                    nodes, block_levels, n_trees if tier == n_lower - 1 else None
                )
                blocks.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
                    tier_path
                )
                block_roots = (
                    spark.read.schema(_BLOCK_SCHEMA)
                    .parquet(tier_path)
                    .select("above.*", _block_root())
                )
                nodes = block_roots.withColumns(
                    {"digest": F.col("top"), "doc_id": F.expr("bigint(NULL)")}
                )
        return cls(spark, path)

    def root(self) -> str | None:
        """Return the Merkle root over all rows, or None if the manifest is empty."""
        return self._tiers[-1].select(_block_root()).agg(F.max("top")).first()[0]

    def proofs(self) -> DataFrame:
        """Return each leaf's doc_id, tree, position, digest (`leaf`), subroot, root and `proof`.

        A proof has one step per level: the `sibling` digest (null if unpaired) and its `is_left` flag.
        """
        rows = _build_leaf_paths(self._tiers[0]).withColumns(
            {"proof": F.col("steps"), "subroot": _non_top_tree_root()}
        )
        for paths in self._upper_paths:
            rows = _join_parent_paths(rows, paths).withColumns(
                {
                    "proof": F.concat("proof", "steps"),
                    "subroot": F.coalesce(_non_top_tree_root(), "subroot"),
                }
            )
        return rows.selectExpr(
            *_LEAF_COLUMNS, "leaf", "subroot", "top AS root", "proof"
        )

    def branch(self, revisions: DataFrame) -> DataFrame:
        """Create one version per matching leaf for each distinct (leaf, new_leaf) in `revisions`.

        A version has the leaf's doc_id, tree and position, the new_leaf, its own `root`, and the
        path-copied nodes in `copies`. Revisions of unknown leaves are ignored.
        """
        revisions = stored(
            revisions.select("leaf", "new_leaf").dropna().distinct(), "revisions"
        )
        versions = _build_leaf_paths(self._tiers[0]).join(
            _with_join_hint(revisions, 2 * revisions.count()), "leaf"
        )
        new_leaf = F.struct("tree", "level", "index", F.col("new_leaf").alias("digest"))
        versions = versions.withColumn("copies", _append_ancestors(F.array(new_leaf)))
        for paths in self._upper_paths:
            versions = _join_parent_paths(versions, paths).withColumn(
                "copies", _append_ancestors("copies")
            )
        return versions.selectExpr(
            *_LEAF_COLUMNS,
            "new_leaf",
            "element_at(copies, -1).digest AS root",
            "copies",
        )

    def audit(self, documents: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
        """Return the doc_ids whose rows differ from the manifest; empty if the table is intact.

        Each has n_missing (rows only in the manifest), n_added (rows only in `documents`) and a
        `status` of missing, added or altered (both). Duplicate rows count individually, and null
        ids are treated as one id. If exactly one row replaced another, `leaf` and `new_leaf` are
        set so that the result can be passed to `branch` as a revision.
        """
        expected = self._tiers[0].selectExpr(
            "inline(arrays_zip(doc_ids, levels[0]))", "-1"
        )
        actual = documents.select(
            F.col("doc_id").cast("long"), leaf_digest(fields), F.lit(1)
        )
        count_diff = F.col("surplus")
        is_replacement = F.expr("n_missing = 1 AND n_added = 1")
        status = F.when(F.col("n_added") == 0, "missing").when(
            F.col("n_missing") == 0, "added"
        )
        return (
            expected.union(actual)
            .toDF("doc_id", "digest", "surplus")
            .groupBy("doc_id", "digest")
            .agg(F.sum(count_diff).alias("surplus"))
            .filter(count_diff != 0)
            .groupBy("doc_id")
            .agg(
                F.sum(F.greatest(-count_diff, F.lit(0))).alias("n_missing"),
                F.sum(F.greatest(count_diff, F.lit(0))).alias("n_added"),
                F.min_by("digest", count_diff).alias("leaf"),
                F.max_by("digest", count_diff).alias("new_leaf"),
            )
            .withColumns(
                {
                    name: F.when(is_replacement, F.col(name))
                    for name in ("leaf", "new_leaf")
                }
            )
            .withColumn("status", status.otherwise("altered"))
        )

    def nodes(self, version: DataFrame | None = None) -> DataFrame:
        """Return each node's tree, level, index and digest, optionally for one row of `branch`."""
        base_nodes = reduce(DataFrame.union, _tier_nodes(self._tiers))
        if version is None:
            return base_nodes
        if version.limit(2).count() != 1:
            raise ValueError("a version is exactly one row")
        copies = version.select(F.inline("copies"))
        unchanged = base_nodes.join(
            F.broadcast(copies), ["tree", "level", "index"], "left_anti"
        )
        return unchanged.unionByName(copies)

    @cached_property
    def _tiers(self) -> list[DataFrame]:
        folder = Folder(self.spark, self.path)
        names = [name for name in folder.names() if name.startswith("tier-")]
        if not names or not folder.is_published():
            raise FileNotFoundError(f"{self.path} holds no manifest")
        return [
            self.spark.read.schema(_BLOCK_SCHEMA).parquet((folder / name).path)
            for name in names
        ]

    @cached_property
    def _upper_paths(self) -> list[DataFrame]:
        """Block paths per upper tier. Tiers with the hottest join keys are small enough to broadcast."""
        n_digests = F.zeroifnull(F.sum(F.size("doc_ids") * F.size("levels")))
        return [
            _with_join_hint(
                _build_block_paths(blocks).drop("doc_id", "digest"),
                blocks.agg(n_digests).first()[0],
            )
            for blocks in self._tiers[1:]
        ]


_LEAF_COLUMNS = ("doc_id", "leaf_tree AS tree", "position")


def _assign_leaf_positions(leaves: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the leaves with their node key and tree size, the tree count and the max tree size."""
    ordered = add_row_index(leaves, ["group", "doc_id", "digest"], "number").frame
    group_aggs = F.min("number").alias("origin"), F.count("*").alias("size")
    trees = add_row_index(ordered.groupBy("group").agg(*group_aggs), ["origin"], "tree")
    nodes = join_group_aggregate(
        ordered, hint_join_by_size(trees.frame, trees.size), ["group"]
    ).withColumns({"level": F.lit(0), "index": F.col("number") - F.col("origin")})
    return nodes, trees.size, trees.frame.agg(F.max("size")).first()[0] or 0


def _count_tiers(n_nodes: int, block_levels: int) -> int:
    return math.ceil(max(n_nodes - 1, 1).bit_length() / block_levels)


def _hash_blocks(
    nodes: DataFrame, block_levels: int, n_subroots: int | None
) -> DataFrame:
    """Hash each aligned block of nodes up to its root, which is a subroot if `n_subroots` is set."""

    def append_parent_level(acc: Column, _: Column) -> Column:
        children = F.element_at(acc, -1)
        left_indices = F.sequence(F.lit(0), F.size(children) - 1, F.lit(2))
        parents = F.transform(
            left_indices, lambda i: _digest(F.get(children, i), F.get(children, i + 1))
        )
        return F.array_append(acc, parents)

    last_index = F.col("size") - 1
    height = F.when(
        last_index > 0, F.least(F.length(F.bin(last_index)), F.lit(block_levels))
    ).otherwise(0)
    levels = F.aggregate(
        F.array_repeat(F.lit(0), height), F.array("members.digest"), append_parent_level
    )
    if n_subroots is None:
        next_tier_node = (
            "tree",
            F.shiftright(last_index, block_levels) + 1,
            F.col("level") + height,
            "block",
        )
    else:
        next_tier_node = F.lit(TOP_TREE), F.lit(n_subroots), F.lit(0), "tree"
    return (
        nodes.groupBy(
            "tree", "size", "level", F.shiftright("index", block_levels).alias("block")
        )
        .agg(
            F.sort_array(F.collect_list(F.struct("index", "digest", "doc_id"))).alias(
                "members"
            )
        )
        .withColumn("first", F.shiftleft("block", block_levels))
        .select(
            F.struct(
                "tree",
                "level",
                "first",
                "members.doc_id",
                levels,
                F.struct(*next_tier_node),
            )
        )
        .toDF("block")
        .select(F.col("block").cast(f"struct<{_BLOCK_SCHEMA}>"))
        .select("block.*")
    )


def _build_block_paths(blocks: DataFrame) -> DataFrame:
    """Return one row per bottom-level node, with the proof `steps` to its block's root.

    `top` is the block root's digest, and `above` locates that root in the next tier.
    """

    def build_path(digest: Column, offset: Column) -> Column:
        def build_step(nodes: Column, height: Column) -> Column:
            node_index = F.call_function("shiftright", offset, height)
            sibling = F.get(nodes, node_index.bitwiseXOR(1))
            return F.struct(
                sibling.alias("sibling"), (node_index % 2 == 1).alias("is_left")
            )

        return F.struct(
            (F.col("first") + offset).alias("index"),
            F.get("doc_ids", offset).alias("doc_id"),
            digest.alias("digest"),
            F.transform(F.slice("levels", 1, F.size("levels") - 1), build_step).alias(
                "steps"
            ),
        )

    projected = blocks.select(
        "tree",
        "level",
        "above",
        _block_root(),
        F.transform(F.get("levels", 0), build_path),
    )
    return projected.toDF("tree", "level", "above", "top", "paths").select(
        "tree", "level", "above", "top", F.inline_outer("paths")
    )


def _build_leaf_paths(blocks: DataFrame) -> DataFrame:
    leaf_key_columns = {"leaf_tree": F.col("tree"), "position": F.col("index")}
    return (
        _build_block_paths(blocks)
        .withColumnRenamed("digest", "leaf")
        .withColumns(leaf_key_columns)
    )


def _join_parent_paths(rows: DataFrame, paths: DataFrame) -> DataFrame:
    """Replace each row's path with the next tier's path that starts at its block root."""
    passthrough_columns = [name for name in rows.columns if name not in paths.columns]
    return rows.select(*passthrough_columns, "above.tree", "above.index").join(
        paths, ["tree", "index"]
    )


def _append_ancestors(copies: Column | str) -> Column:
    """Extend `copies` with the rehashed ancestors of its last node within the current block."""

    def append_ancestor(acc: Column, height: Column) -> Column:
        ancestor = F.struct(
            "tree",
            (F.col("level") + height + 1).alias("level"),
            F.call_function("shiftright", F.col("index"), height + 1).alias("index"),
            _parent_digest(
                F.element_at(acc, -1)["digest"], F.get("steps", height)
            ).alias("digest"),
        )
        return F.array_append(acc, ancestor)

    return F.aggregate(F.transform("steps", lambda _, i: i), copies, append_ancestor)


def _tier_nodes(tiers: Sequence[DataFrame]) -> Iterator[DataFrame]:
    """Yield each tier's nodes, skipping bottom levels that duplicate the previous tier's roots."""
    for tier, blocks in enumerate(tiers):
        yield (
            blocks.selectExpr(
                "tree", "level", "first", "posexplode(levels) AS (up, nodes)"
            )
            .filter(F.col("up") >= min(tier, 1))
            .selectExpr(
                "tree", "level", "first", "up", "posexplode(nodes) AS (place, digest)"
            )
            .selectExpr(
                "tree",
                "level + up AS level",
                "shiftright(first, up) + place AS index",
                "digest",
            )
        )


def _with_join_hint(df: DataFrame, n_digests: int) -> DataFrame:
    """Apply a size-based join hint, counting each digest as three narrow rows."""
    return hint_join_by_size(df, 3 * n_digests)


def _block_root() -> Column:
    return F.element_at("levels", -1)[0].alias("top")


def _non_top_tree_root() -> Column:
    return F.when(F.col("tree") != TOP_TREE, F.col("top"))


def _parent_digest(node: Column, step: Column) -> Column:
    sibling = step["sibling"]
    is_left = step["is_left"]
    return _digest(F.when(is_left, sibling), node, F.when(~is_left, sibling))


def _digest(*parts: Column) -> Column:
    """Return the SHA-256 of the concatenated non-null parts."""
    return F.sha2(F.concat_ws("", *parts), 256)
