"""The Merkle manifest against a plain version, on small rows made up for the tests."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from plinth.llm import manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """Last digest, and for every node the siblings before and after its way up."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, own in enumerate(at):
            first = own // 16 * 16
            paths[i].append(("".join(nodes[first:own]), "".join(nodes[own + 1:first + 16])))
            at[i] = own // 16
        nodes = [digest(*nodes[k:k + 16]) for k in range(0, len(nodes), 16)]
    return nodes[0], paths


@pytest.mark.parametrize("sizes", [[1], [2, 1, 17], [300, 16, 257, 1, 4100], [3] * 40])
def test_manifest_equals_a_plain_tree(spark, sizes):
    names = [None, "", "b", "a", "É", *(f"s{i}" for i in range(40))]
    rows = [(i, names[g], digest(str(g), str(i))) for g, n in enumerate(sizes) for i in range(-5, n - 5)]
    random.Random(1).shuffle(rows)
    groups = {}
    for key, name, leaf in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(name, []).append((key, leaf))
    order = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: plain_tree([leaf for _, leaf in groups[name]]) for name in order}
    root, tops = plain_tree([trees[name][0] for name in order])
    got = {(r.source, r.doc_id): r for r in manifest.build_manifest(
        spark.createDataFrame(rows, "doc_id long, source string, leaf string")).collect()}
    assert len(got) == len(rows)
    for name, top in zip(order, tops):
        for (key, leaf), path in zip(groups[name], trees[name][1]):
            r = got[name, key]
            assert (r.leaf, r.subroot, r.root) == (leaf, trees[name][0], root)
            assert [tuple(x) for x in r.path] == path + top


def test_leaf_and_proof_of_odd_rows(spark):
    rows = [(None, None, "é\n", "x"), (3, "s", None, "y"), (3, "s", None, "y"), (4, "s", "", "z"), (5, "s", "a" * 100_000, "z")]
    documents = spark.createDataFrame(rows, "doc_id long, source string, text string, node string")
    leaves = documents.withColumn("leaf", manifest.leaf_digest([documents.doc_id, documents.source, documents.text]))
    got = manifest.build_manifest(leaves).withColumn("folded", manifest.fold_up(F.col("leaf"))).collect()
    assert {r.leaf for r in got} == {digest("--3:é\n"), digest("1:31:s-"), digest("1:41:s0:"), digest("1:51:s100000:" + "a" * 100_000)}
    assert len(got) == 5 and all(r.folded == r.root for r in got)
    assert manifest.build_manifest(leaves.limit(0)).count() == 0
