"""The Merkle manifest against a plain tree built level by level. All rows are made up for the test."""

import zlib
from hashlib import sha256

import pytest

from rankflow.llm import jobs, manifest


def _hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """The root and each leaf's siblings, by hashing whole levels."""
    nodes, place, siblings = list(leaves), list(range(len(leaves))), [[] for _ in leaves]
    while len(nodes) > 1:
        for leaf, at in enumerate(place):
            siblings[leaf] += nodes[at ^ 1 : (at ^ 1) + 1]
            place[leaf] = at // 2
        nodes = [_hash(*nodes[k : k + 2]) for k in range(0, len(nodes), 2)]
    return nodes[0], siblings


def _leaf(row):
    return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def expected(rows):
    """What the query returns for rows of doc_id, source, lang, n_chars, text."""
    langs = sorted({r[2] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    groups = [sorted((r for r in rows if r[2] == lang), key=lambda r: r[0]) for lang in langs]
    trees = [plain_tree([_leaf(r) for r in g]) for g in groups]
    root, above = plain_tree([t[0] for t in trees])
    out = {}
    for group, (subroot, siblings), over in zip(groups, trees, above, strict=True):
        for row, own in zip(group, siblings, strict=True):
            changed = zlib.crc32(str(row[0]).encode()) % 7 == 0 and row[3] is not None
            out[row[0]] = (_leaf(row), subroot, root, _hash(*own, *over), not changed)
    return out


@pytest.mark.parametrize("height", [2, 12])
def test_manifest_matches_a_plain_tree(spark, tmp_path, monkeypatch, height):
    monkeypatch.setattr(manifest, "HEIGHT", height)
    rows = [(i * 3, "s", "en" if i % 3 else None, i, f"text é {i}") for i in range(130)]
    rows += [(1000 + i, None, "zz" if i else "", None if i % 2 else 5, None if i % 5 else "x" * 40_000) for i in range(18)]
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    spark.createDataFrame(rows, schema).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    found = jobs.document_manifest(spark, str(tmp_path)).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in found} == expected(rows)
    assert len(found) == len(rows)
    assert all((r.folded_root == r.root) == r.verified for r in found)


def test_a_lone_leaf_is_its_own_root_and_no_rows_have_none(spark):
    one = spark.createDataFrame([(1, None, "ab", "old")], "id long, kind string, leaf string, subroot string")
    rows, root = manifest.build_manifest(one, "kind", "id")
    assert root == "ab" and [tuple(r) for r in rows.collect()] == [(1, None, "ab", "ab", [])]
    rows, root = manifest.build_manifest(one.limit(0), "kind", "id")
    assert root is None and rows.count() == 0


def test_repeated_rows_are_leaves_of_their_own(spark):
    twice = spark.createDataFrame([(None, "k", "ab")] * 2 + [(3, "k", "cd")], "id long, kind string, leaf string")
    rows, root = manifest.build_manifest(twice, "kind", "id")
    assert root == plain_tree(["ab", "ab", "cd"])[0] and rows.count() == 3
    assert rows.where(manifest.folded("leaf") == root).count() == 3
