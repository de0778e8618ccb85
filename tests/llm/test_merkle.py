"""The Merkle manifest against a plain version that sorts all rows."""

from __future__ import annotations

import hashlib
import zlib

import pytest

from fleet_exposure.llm import merkle, queries

DOCS = "text string, doc_id long, source string, lang string, n_chars long, leaf string, row int"


def sha(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def plain_leaf(*fields) -> str:
    return sha(*["-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields])


def plain_tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top node, and for every leaf what stands left and right of its nodes."""
    nodes, paths, members = leaves, [[] for _ in leaves], [[k] for k in range(len(leaves))]
    while len(nodes) > 1:
        runs = [range(k, min(k + 16, len(nodes))) for k in range(0, len(nodes), 16)]
        for run in runs:
            for k in run:
                for leaf in members[k]:
                    paths[leaf].append(("".join(nodes[run[0] : k]), "".join(nodes[k + 1 : run[-1] + 1])))
        members = [[leaf for k in run for leaf in members[k]] for run in runs]
        nodes = [sha(*[nodes[k] for k in run]) for run in runs]
    return nodes[0], paths


def plain_manifest(rows) -> list[tuple]:
    sources: dict = {}
    for text, doc_id, source, lang, n, *_ in rows:
        sources.setdefault(source, []).append((doc_id is not None, doc_id or 0, plain_leaf(doc_id, source, lang, n, text), doc_id, lang, n, text))
    named = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    ordered = {s: sorted(sources[s], key=lambda r: r[:3]) for s in named}
    trees = {s: plain_tree([r[2] for r in ordered[s]]) for s in named}
    root, upper = plain_tree([trees[s][0] for s in named])
    out = []
    for k, s in enumerate(named):
        for (*_, leaf, doc_id, lang, n, text), path in zip(ordered[s], trees[s][1], strict=True):
            path = path + upper[k]
            node = leaf
            if doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0:
                lower = None if text is None else "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
                node = plain_leaf(doc_id, s, lang, n, lower)
            for left, right in path:
                node = sha(left, node, right)
            out.append((doc_id, leaf, trees[s][0], root, sha(*[a + b for a, b in path]), node, node == root))
    return out


def _check(spark, folder, rows) -> list:
    spark.createDataFrame(rows, DOCS).repartition(5).write.parquet(f"{folder}/documents.parquet")
    got = queries.document_manifest(spark, str(folder)).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, plain_manifest(rows)))
    return got


def test_manifest_of_odd_rows(spark, tmp_path):
    big = 1 << 62
    ids = [*range(0, 1200, 3), *range(70_000, 70_300), -5, -big, big, big + 64]
    rows = [(f"Text {i} É", i, "Ab"[i % 2] if i % 7 else "much", "en", i % 9, "clash", 1) for i in ids]
    rows += [("Same", 9, "much", "en", 4, "", 2)] * 40  # one id and text many times
    rows += [(None, 9, "much", None, None, None, None), ("", 10, None, "", 0, "", 0), ("no id", None, "much", "en", 5, "", 0)]
    rows += [("neither", None, "much", "en", 5, "", 0), ("LONG " * 50_000, 5_000_000, "lone", "en", 1, "", 0), ("é", 1, "é", "de", 1, "", 0)]
    got = _check(spark, tmp_path, rows)
    assert 0 < sum(not r["verified"] for r in got) < len(got) / 3


@pytest.mark.parametrize("rows", [[], [("One", 3, "a", "en", 3, "", 0)], [("A", 1, None, "en", 1, "", 0), ("b", 2, None, "en", 1, "", 0)]])
def test_small_manifests(spark, tmp_path, rows):
    if rows:
        _check(spark, tmp_path, rows)
    else:
        assert merkle.with_proofs(spark.createDataFrame([], "doc_id long, source string, leaf string")).count() == 0
