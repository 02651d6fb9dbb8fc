"""The Merkle tree against one built node by node."""

import hashlib

import pytest
from pyspark.sql import functions as F

from segmentary.llm.merkle import folded, proof_digest, row_digest, with_proofs


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(leaves):
    """The root of some nodes, and for each the siblings on its way up."""
    paths, nodes, under = [[] for _ in leaves], list(leaves), [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        for at, members in enumerate(under):
            first = at - at % 3
            siblings = nodes[first:at] + nodes[at + 1 : first + 3]
            for i in members:
                paths[i] += siblings
        under = [sum(under[i : i + 3], []) for i in range(0, len(nodes), 3)]
        nodes = [_hash(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


def _field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def _check(docs):
    rows = [r.asDict() for r in docs.select("doc_id", "source", "text").collect()]
    groups = {}
    for row in rows:
        row["leaf"] = _hash(*[_field(row[c]) for c in ("doc_id", "source", "text")])
        groups.setdefault(row["source"], []).append(row)
    names = sorted(groups, key=lambda name: b"" if name is None else b"=" + name.encode())
    tops = []
    for name in names:
        groups[name].sort(key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, r["leaf"]))
        subroot, paths = _tree([r["leaf"] for r in groups[name]])
        tops.append((subroot, paths))
    root, upper = _tree([subroot for subroot, _ in tops])
    want = [
        (str(row["doc_id"]), row["leaf"], subroot, root, _hash(*path, *above))
        for name, (subroot, paths), above in zip(names, tops, upper, strict=True) for row, path in zip(groups[name], paths, strict=True)]
    changed = row_digest("doc_id", "source", F.concat("text", F.lit("!")))
    found = with_proofs(docs, "source", "doc_id", row_digest("doc_id", "source", "text"), {"doc_id": F.col("doc_id"), "changed": changed, "empty": F.col("text").isNull()})
    found = found.withColumns({"proof": proof_digest(F.col("path")), "folded": folded(F.col("leaf"), F.col("path")), "wrong": folded(F.col("changed"), F.col("path"))}).collect()
    assert sorted((str(r["doc_id"]), r["leaf"], r["subroot"], r["root"], r["proof"]) for r in found) == sorted(want)
    assert all(r["folded"] == root for r in found)
    assert all((r["wrong"] == root) == r["empty"] for r in found)


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 2}, {"a": 3, None: 1}, {"a": 729, "b": 730, "": 28, "é": 2188, "z": 1, "B": 5}])
def test_trees_of_any_size(spark, sizes):
    rows = [(n * 10_000 + i * 7 % 5003, source, f"text {i}") for n, (source, size) in enumerate(sizes.items()) for i in range(size)]
    _check(spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(6))


def test_more_sources_than_a_block_holds(spark):
    _check(spark.range(1500).select(F.col("id").alias("doc_id"), F.concat(F.lit("s"), (F.col("id") % 800).cast("string")).alias("source"), F.lit("x").alias("text")))


def test_odd_rows(odd_docs, no_docs):
    _check(odd_docs)
    assert with_proofs(no_docs, "source", "doc_id", row_digest("text"), {"doc_id": F.col("doc_id")}).count() == 0
