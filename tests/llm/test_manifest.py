"""The dataset manifest against a tree built in plain Python from made-up documents."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from blendwatch.llm import manifest

COLUMNS = "doc_id long, source string, lang string, n_chars long, text string, copy string, tree string"


def h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def hashed(values) -> str:
    return h(*("-" if x is None else f"{len(str(x).encode())}:{x}" for x in values))


def tree_of(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root of a tree and each leaf's siblings, by levels built one after another."""
    beside, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i, leaves in enumerate(below):
            run = range(i // 16 * 16, min(i // 16 * 16 + 16, len(nodes)))
            for leaf in leaves:
                beside[leaf] += [nodes[j] for j in run if j != i]
        nodes, below = (
            [h(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)],
            [sum(below[i:i + 16], []) for i in range(0, len(below), 16)],
        )
    return nodes[0], beside


@pytest.mark.parametrize("levels", [1, 3])
def test_proofs(spark, levels):
    pick = random.Random(4)
    sizes = {None: 1, "": 16, "Z": 17, "a": 300, "é": 33, **{f"s{i}": i for i in range(1, 20)}}
    rows = []
    for source, n in sizes.items():
        for _ in range(n):
            text = pick.choice([None, "", "Ab c\n", "é漢", "x" * 3000, "word"])
            rows.append([len(rows), source, pick.choice([None, "en", "-"]), pick.choice([None, 0, 12]), text])
    pick.shuffle(rows)
    rows += [rows[0], rows[0], [None, "a", None, None, None]]
    docs = [(*r, r[4] if (r[0] or 0) % 3 else "forged", "t") for r in rows]

    leaves = {}
    for r in rows:
        leaves.setdefault(r[1], []).append((-1 if r[0] is None else r[0], hashed(r)))
    order = sorted(leaves, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree_of([leaf for _, leaf in sorted(leaves[s])]) for s in order}
    root, above = tree_of([trees[s][0] for s in order])
    expected = []
    for s, beside in zip(order, above):
        for (doc_id, leaf), below in zip(sorted(leaves[s]), trees[s][1]):
            expected.append((doc_id, leaf, trees[s][0], root, h(*below, *beside)))

    found = manifest.prove_documents(spark.createDataFrame(docs, COLUMNS), "copy", levels).collect()
    got = [(-1 if r.doc_id is None else r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256) for r in found]
    assert sorted(got) == sorted(expected)
    assert all((r.folded_root == root) == r.verified == bool((r.doc_id or 0) % 3) for r in found)


def test_a_single_document_and_none(spark):
    docs = spark.createDataFrame([(7, None, None, None, None, None, None)], COLUMNS)
    leaf = h("1:7", "-", "-", "-", "-")
    assert [tuple(r) for r in manifest.prove_documents(docs).collect()] == [(7, leaf, leaf, leaf, h(), leaf, True)]
    assert manifest.prove_documents(docs.where(F.lit(False))).count() == 0
