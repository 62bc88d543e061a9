"""The Merkle manifest against a plain version over small trees of every shape."""

from __future__ import annotations

from hashlib import sha256

import pytest

from sheetseries.llm.merkle import add_proofs, folded_root, leaf_digest, run_document_manifest

ROWS = "name string, id long, leaf string, tree string, root string, place string"


def digest(parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves, fanout):
    """The root, and for each leaf its siblings' digests level by level."""
    proofs = [[] for _ in leaves]
    nodes, at = leaves, list(range(len(leaves)))
    while len(nodes) > 1:
        for leaf, k in enumerate(at):
            run = k - k % fanout
            proofs[leaf].append(("".join(nodes[run:k]), "".join(nodes[k + 1 : run + fanout])))
        at = [k // fanout for k in at]
        nodes = [digest(nodes[k : k + fanout]) for k in range(0, len(nodes), fanout)]
    return nodes[0], proofs


def plain_manifest(rows, fanout):
    groups = {}
    for name, key, leaf, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1] is not None, r[1] or 0, r[2])):
        groups.setdefault(name, []).append((key, leaf))
    trees = {name: plain_tree([leaf for _, leaf in leaves], fanout) for name, leaves in groups.items()}
    root, upper = plain_tree([subroot for subroot, _ in trees.values()], fanout)
    return sorted((str(name), str(key), leaf, [*proof, *above], subroot, root)
                  for (name, leaves), (subroot, proofs), above in zip(groups.items(), trees.values(), upper)
                  for (key, leaf), proof in zip(leaves, proofs))


@pytest.mark.parametrize(("fanout", "levels", "sizes"), [
    (2, 1, [23, 1, 2, 3, 8, 9, 17, 5]), (2, 2, [7]), (3, 1, [29, 28, 4, 10, 1]), (2, 12, [1]), (4, 1, [70, 3])])
def test_proofs_equal_a_plain_tree(spark, fanout, levels, sizes):
    rows = [(None if g == 0 else f"ü{g}", k, digest([str(g), str(k)]), "own", "own", "own") for g, n in enumerate(sizes) for k in range(n)]
    rows += [(None, None, digest("x"), "own", "own", "own"), rows[0]]  # a null key and a repeated row
    got = add_proofs(spark.createDataFrame(rows, ROWS).repartition(3), "name", "id", fanout, levels)
    assert got.columns == ["name", "id", "leaf", "tree", "place", "proof", "subroot", "root"]
    assert got.filter(folded_root("leaf", "proof") != got.root).count() == 0
    assert sorted((str(r.name), str(r.id), r.leaf, [tuple(s) for s in r.proof], r.subroot, r.root) for r in got.collect()) == plain_manifest(rows, fanout)


def test_leaves_tell_null_from_text(spark):
    values = [("a", None), ("-", "ü"), ("", "1:a")]
    got = [r[0] for r in spark.createDataFrame(values, "a string, b string").select(leaf_digest("a", "b")).collect()]
    assert got == [digest(["1:a-"]), digest(["1:-2:ü"]), digest(["0:3:1:a"])]


def test_empty_table(spark):
    assert add_proofs(spark.createDataFrame([], ROWS), "name", "id").collect() == []


def test_documents(spark, tiny):
    found = run_document_manifest(spark, tiny)
    assert found.select("root").distinct().count() == 1 and found.filter(folded_root("leaf", "proof") != found.root).count() == 0
