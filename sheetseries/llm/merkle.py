"""A Merkle manifest of a dataset: one digest for all of it, and a short proof for every row.

Rows are the leaves of one tree per group, and the groups' roots those of a last tree.  Each task hashes
an aligned block of leaves by itself.  The blocks' roots then go through a butterfly exchange: in every
round, groups of as many blocks as the tree's fanout swap the roots of the subtrees that they stand for,
and each hashes the common parent for itself.  So every block has collected its own upper proof when it
arrives at the root, and nothing is sent back down.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import prepare, saved
from .corpus import read_corpus
from .ordering import numbered

#: The siblings of one level: their digests before and after the node, joined.
STEP = "struct<before: string, after: string>"
_PROOF = f"array<{STEP}>"
_ARROW_PROOF = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def leaf_digest(*values: Column | str) -> Column:
    """The digest of one row: each value is its size in UTF-8 bytes, a colon and its text; ``-`` if null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded_root(leaf: Column | str, proof: Column | str) -> Column:
    """The root that follows from a leaf and its proof; it equals the manifest's if the leaf is genuine."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda node, step: F.sha2(F.concat(step.before, node, step.after), 256))


def _joined_digest(digests: Sequence[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def _tree_levels(leaves: list[str], fanout: int, height: int | None) -> list[list[str]]:
    """The nodes of every level, from the leaves up; ``height`` levels above them, or up to a single node."""
    levels = [leaves]
    while len(levels) <= height if height is not None else len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([_joined_digest(below[k : k + fanout]) for k in range(0, len(below), fanout)])
    return levels


def _siblings(levels: list[list[str]], k: int, fanout: int) -> Iterator[dict[str, str]]:
    """What stands beside leaf ``k`` and its ancestors, level by level."""
    for nodes in levels:
        run = k - k % fanout
        yield {"before": "".join(nodes[run:k]), "after": "".join(nodes[k + 1 : run + fanout])}
        k //= fanout


def _height(blocks: int, levels: int) -> int | None:
    """A tree of one block ends with its last single node; in larger ones every block has its full height."""
    return levels if blocks > 1 else None


def _exchange(nodes: DataFrame, fanout: int) -> DataFrame:
    """Give each node (tree, at, size, root) of a tree with ``size`` of them the tree's root and its own ``proof``.

    In round r, the nodes whose places differ only in digit r (base ``fanout``) form a group.  A last
    subtree with fewer nodes than the others sends its root to the groups that it has no node for.
    """
    largest = nodes.agg(F.max("size")).first()[0] or 1
    nodes = nodes.select("tree", "at", "size", "root", F.array().cast(_PROOF).alias("proof"))
    width = 1
    while width < largest:
        offset, child = F.col("at") % width, F.floor(F.col("at") / width)
        # Nodes in this subtree, which only the last one of a tree can lack.
        present = F.least(F.lit(width), F.col("size") - child * width)
        lanes = F.when(F.floor(child / fanout) * fanout == child, F.array(offset)).otherwise(
            F.sequence(offset, F.lit(width - 1).cast("long"), present.cast("long")))
        sent = nodes.withColumn("child", child).withColumn("lane", F.explode(lanes))
        swapped = sent.groupBy("tree", F.floor(F.col("child") / fanout).alias("parent"), "lane", "size").agg(
            F.array_sort(F.collect_list(F.struct("child", "at", "root", "proof"))).alias("group"))
        member = swapped.select("*", F.explode("group").alias("own")).filter(F.col("own.at") % width == F.col("lane"))

        def digests(keep) -> Column:
            return F.array_join(F.transform(F.filter("group", keep), lambda g: g.root), "")

        step = F.struct(digests(lambda g: g.child < F.col("own.child")).alias("before"),
                        digests(lambda g: g.child > F.col("own.child")).alias("after"))
        open_tree = F.col("size") > width  # smaller trees have arrived at their root
        nodes = member.select(
            "tree", "own.at", "size",
            F.when(open_tree, F.sha2(digests(lambda g: F.lit(True)), 256)).otherwise(F.col("own.root")).alias("root"),
            F.when(open_tree, F.concat("own.proof", F.array(step))).otherwise(F.col("own.proof")).alias("proof"))
        width *= fanout
    return nodes


def add_proofs(leaves: DataFrame, group: str, order: str, fanout: int = 2, levels: int = 12) -> DataFrame:
    """Add each row's ``proof``, its group's ``subroot`` and the table's ``root`` to ``leaves``, which has a ``leaf``.

    The leaves of a ``group`` ascend by ``order``, then by their digest; groups ascend by name, and nulls
    come first in both.  While a level has several nodes, every ``fanout`` in a row become the digest of
    their joined digests; the last run may be shorter, even a single node.  The groups' roots form the last
    tree in the same way.  Repeated rows are leaves of their own; an empty table gives no rows.  Other
    columns stay, but for those called like the added ones.  Tasks hold ``fanout ** levels`` leaves at a time.
    """
    kept = [c for c in leaves.columns if c not in ("proof", "subroot", "root")]
    rows = numbered(leaves.select(F.col(group).alias("group"), F.col(order).alias("key"), "leaf", F.struct(*kept).alias("row")),
                    ["group", "key"], ["group", "key", "leaf"])
    groups = rows.groupBy("group").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    trees = saved(numbered(groups, ["group"], ["group"]).select(F.col("group").alias("name"), "first", "n", F.col("place").alias("tree")), "trees")
    at, size = F.col("place") - F.col("first"), fanout**levels
    placed = rows.join(trees, F.col("group").eqNullSafe(F.col("name"))).select(
        "tree", F.floor(at / size).alias("block"), F.ceil(F.col("n") / size).alias("blocks"), "place", "leaf", "row")

    def block_levels(block: pa.Table) -> list[list[str]]:
        return _tree_levels(block.column("leaf").to_pylist(), fanout, _height(block.column("blocks")[0].as_py(), levels))

    def block_root(block: pa.Table) -> pa.Table:
        root = block_levels(block.sort_by("place"))[-1]
        return pa.table({**{c: block.column(c)[:1] for c in ("tree", "block", "blocks")}, "root": root})

    roots = saved(placed.drop("row").groupBy("tree", "block").applyInArrow(
        block_root, "tree long, block long, blocks long, root string"), "block-roots")
    blocks = saved(_exchange(roots.select("tree", F.col("block").alias("at"), F.col("blocks").alias("size"), "root"), fanout), "block-proofs")
    subroots = blocks.filter("at = 0").select(
        F.lit(0).cast("long").alias("tree"), F.col("tree").alias("at"), F.lit(trees.count()).cast("long").alias("size"), "root")
    top = _exchange(subroots, fanout).select(F.col("at").alias("tree"), F.col("root").alias("top"), F.col("proof").alias("rest"))
    upper = blocks.join(top, "tree").select(
        "tree", F.col("at").alias("block"), F.col("root").alias("subroot"), F.col("top").alias("root"), F.concat("proof", "rest").alias("upper"))

    def prove(block: pa.Table, above: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        below, upper_steps = block_levels(block)[:-1], above.column("upper")[0].as_py()
        proofs = [[*_siblings(below, k, fanout), *upper_steps] for k in range(len(block))]
        ends = {c: pa.array([above.column(c)[0].as_py()] * len(block), pa.string()) for c in ("subroot", "root")}
        return pa.table({"row": block.column("row"), "proof": pa.array(proofs, _ARROW_PROOF), **ends})

    row = placed.schema["row"].dataType.simpleString()
    proven = placed.groupBy("tree", "block").cogroup(upper.groupBy("tree", "block")).applyInArrow(
        prove, f"row {row}, proof {_PROOF}, subroot string, root string")
    return proven.select("row.*", "proof", "subroot", "root")


def proof_digest(proof: Column | str) -> Column:
    """One digest for all siblings of a proof, level by level."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step.before, step.after)), ""), 256)


#: The columns of ``documents`` that a leaf stands for.
DOCUMENT_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def run_document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The manifest of all documents, with a tree for every language."""
    docs = read_corpus(prepare(spark), root, "documents")
    return add_proofs(docs.select("doc_id", "lang", leaf_digest(*DOCUMENT_COLUMNS).alias("leaf")), "lang", "doc_id")
