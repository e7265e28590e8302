"""Manifests against trees built in plain Python."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from platebook.llm import merkle


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def root_and_proofs(leaves):
    proofs, nodes = [[] for _ in leaves], [(leaf, [i]) for i, leaf in enumerate(leaves)]
    while len(nodes) > 1:
        above = []
        for pair in (nodes[i : i + 2] for i in range(0, len(nodes), 2)):
            for k, (_, members) in enumerate(pair):
                for i in members:
                    proofs[i].append((k == 1, pair[1 - k][0] if len(pair) == 2 else None))
            above.append((digest(*[node for node, _ in pair]), sum((members for _, members in pair), [])))
        nodes = above
    return nodes[0][0], proofs


@pytest.mark.parametrize("levels", [2, 10])
def test_every_row_has_the_roots_and_proof_of_its_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    sizes = {None: 1, "": 2, "a": 21, "b": 8, "é": 5}
    rows = [(i, group, digest(f"{group} {i}"), 0, "x") for group, n in sizes.items() for i in range(n)]
    rows += [(3, "b", digest("b 3"), 0, "x"), (None, "b", digest("no id"), 0, "x")]
    table = spark.createDataFrame(rows[::-1], "id long, lang string, digest string, place int, part string")
    groups = [sorted((r for r in rows if r[1] == lang), key=lambda r: (r[0] is not None, r[0] or 0)) for lang in sizes]
    trees = [root_and_proofs([r[2] for r in group]) for group in groups]
    root, upper = root_and_proofs([subroot for subroot, _ in trees])
    expected = [
        (*own, subroot, root, [*proof, *rest])
        for group, (subroot, proofs), rest in zip(groups, trees, upper, strict=True)
        for own, proof in zip(group, proofs, strict=True)
    ]
    proven = merkle.manifest(table, "lang", "id", "digest")
    found = [(*r.row, r.subroot, r.root, [tuple(step) for step in r.proof]) for r in proven.collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    checked = proven.select(
        (merkle.folded(F.col("row.digest"), F.col("proof")) == F.col("root")).alias("right"),
        (merkle.folded(F.lit("changed"), F.col("proof")) == F.col("root")).alias("wrong"),
    )
    assert set(checked.collect()) == {(True, False)}


def test_manifests_of_one_row_and_of_none(spark):
    table = spark.createDataFrame([(1, None, "0d")], "id long, lang string, digest string")
    assert merkle.manifest(table, "lang", "id", "digest").select("subroot", "root", "proof").collect() == [("0d", "0d", [])]
    assert merkle.manifest(table.where("id = 2"), "lang", "id", "digest").collect() == []


def test_leaf_digests_tell_fields_apart(make_docs, odd_rows):
    docs = make_docs([*odd_rows, (9, "-", "1:", "é"), (9, None, "1:", "é"), (None, "", "", "")])
    found = docs.select("doc_id", "text", "lang", merkle.leaf_digest("doc_id", "text", "lang").alias("leaf")).collect()

    def framed(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    assert [r.leaf for r in found] == [digest(*map(framed, (r.doc_id, r.text, r.lang))) for r in found]
