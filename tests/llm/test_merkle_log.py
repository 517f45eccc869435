"""Merkle proofs against a tree built level by level in plain Python."""

import zlib
from hashlib import sha256

import numpy as np
import pytest

from pricelens.llm.merkle_log import append_run, dataset_proofs, document_proofs, fold, place
from pricelens.session import fresh_path


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """The root over ``nodes`` and the siblings of each on the way to it."""
    level, of, proofs = nodes, list(range(len(nodes))), [[] for _ in nodes]
    while len(level) > 1:
        for leaf, i in enumerate(of):
            if (i ^ 1) < len(level):
                proofs[leaf].append(level[i ^ 1])
            of[leaf] = i >> 1
        level = [h(*level[i:i + 2]) for i in range(0, len(level), 2)]
    return level[0], proofs


def test_every_node_lies_where_its_place_says():
    for n in range(1, 40):
        leaves = [f"leaf{i}" for i in range(n)]
        levels = (n - 1).bit_length()
        log, level = append_run(leaves, levels), leaves
        seen = 0
        for k in range(levels + 1):
            at = place(k, np.arange(len(level)), n)
            assert [log[p] for p in at] == level
            seen += len(level)
            level = [h(*level[i:i + 2]) for i in range(0, len(level), 2)]
        assert seen == len(log)


@pytest.mark.parametrize("run_levels", [2, 12])
def test_proofs_lead_to_the_root(spark, run_levels):
    rows = [(i, name, f"d{i}") for name, ids in (("b", range(37)), ("a", range(50, 51)), ("", range(60, 64)), (None, range(70, 79)))
            for i in ids]
    leaves = spark.createDataFrame(rows, "id long, tree string, digest string").repartition(6)
    found = dataset_proofs(leaves, ["id"], fresh_path(spark, "test-log"), run_levels)
    found = found.withColumn("folded", fold(found.digest, found.steps)).collect()
    groups = {name: [d for _, t, d in rows if t == name] for name in (None, "", "a", "b")}
    built = [tree(g) for g in groups.values()]
    root, tops = tree([r for r, _ in built])
    assert len(found) == len(rows) and {r.root for r in found} == {r.folded for r in found} == {root}
    for (name, group), (subroot, proofs), top in zip(groups.items(), built, tops, strict=True):
        mine = {r.digest: r for r in found if r.tree == name}
        for place_, (leaf, proof) in enumerate(zip(group, proofs, strict=True)):
            r = mine[leaf]
            assert (r["index"], r["size"], r.subroot) == (place_, len(group), subroot)
            assert [s for s in (s.left + s.right for s in r.steps) if s] == proof + top


def test_single_rows_repeated_ids_and_empty_tables(spark):
    one = spark.createDataFrame([(None, None, "d")], "id long, tree string, digest string")
    r = dataset_proofs(one, ["id"], fresh_path(spark, "test-log")).first()
    assert (r.subroot, r.root, r.steps) == ("d", "d", [])
    twice = spark.createDataFrame([(1, "t", "b"), (1, "t", "a"), (1, "t", "a")], "id long, tree string, digest string")
    assert {r.root for r in dataset_proofs(twice, ["id"], fresh_path(spark, "test-log")).collect()} == {tree(["a", "a", "b"])[0]}
    assert dataset_proofs(one.limit(0), ["id"], fresh_path(spark, "test-log")).count() == 0


def leaf(r, n_chars):
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    return h(*map(field, (r.doc_id, r.source, r.lang, n_chars, r.text)))


@pytest.mark.parametrize("table", ["sf001", "odd"])
def test_documents_and_altered_ones(spark, request, table):
    folder = request.getfixturevalue(table)
    docs = spark.read.parquet(f"{folder}/documents.parquet").collect()
    found = {r.doc_id: r for r in document_proofs(spark, folder).collect()}
    groups = [sorted((r for r in docs if r.lang == lang), key=lambda r: r.doc_id)
              for lang in sorted({r.lang for r in docs}, key=lambda v: (v is not None, (v or "").encode()))]
    built = [tree([leaf(r, r.n_chars) for r in g]) for g in groups]
    root, tops = tree([r for r, _ in built])
    assert len(found) == len(docs)
    for group, (subroot, proofs), top in zip(groups, built, tops, strict=True):
        for r, proof in zip(group, proofs, strict=True):
            got = found[r.doc_id]
            altered = zlib.crc32(str(r.doc_id).encode()) % 7 == 0 and r.n_chars is not None
            assert (got.leaf, got.subroot, got.root) == (leaf(r, r.n_chars), subroot, root)
            assert got.proof_sha256 == h(*proof, *top)
            assert got.verified == (not altered) == (got.folded_root == root)
