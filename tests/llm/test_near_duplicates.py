"""Near-duplicate and nearest-neighbour operators against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from fleet_exposure.llm import cap_filters, nearest, simhash
from fleet_exposure.llm.components import connected_components

VECTORS = "vec_id long, embedding array<float>, filters string, links int"


def smallest_reachable(ids, links) -> dict[int, int]:
    """Component labels by repeated relabelling."""
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(100, 140)] + [(5, i) for i in range(200, 260)]
    links += [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(90)] + [(7, 7)]
    rng.shuffle(links)
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = smallest_reachable({i for link in links if link[0] != link[1] for i in link}, [x for x in links if x[0] != x[1]])
    assert got == expected


def test_components_of_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def plain_fingerprint(text: str | None, words: int = 3) -> int:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    found = re.findall(r"[^\x20\x09-\x0d]+", lower)
    shingles = [" ".join(found[i : i + words]) for i in range(max(1, len(found) - words + 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def made_up_documents() -> list[tuple[int | None, str | None]]:
    """Texts of random words with exact copies, near copies, empty and very short ones."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefÉ", k=rng.randint(2, 6))) for _ in range(300)]
    rows: list[tuple[int | None, str | None]] = []
    for k in range(60):
        text = rng.choices(words, k=rng.choice([1, 2, 3, 40, 400]))
        for _ in range(rng.choice([1, 1, 2, 12])):
            copy = list(text)
            if len(copy) >= 40 and k % 3:
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append((1000 - len(rows), " ".join(copy)))
    return [*rows, (1, None), (2, ""), (3, " \n\t "), (4, "Upper"), (5, "upper"), (None, "no id")]


@pytest.mark.parametrize("bucket_rows", [4096, 3])
def test_simhash_groups(spark, monkeypatch, bucket_rows):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", bucket_rows)
    rows = made_up_documents()
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    prints = {i: plain_fingerprint(t) for i, t in rows if i is not None}
    assert {r["doc_id"]: r["fingerprint"] % (1 << 64) for r in got if r["doc_id"] is not None} == prints
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    expected = smallest_reachable(prints, links)
    assert len(set(expected.values())) < len(prints) - 50
    assert {r["doc_id"]: r["component_id"] for r in got} == expected | {None: None}
    assert len(got) == len(rows)


def test_simhash_rows_that_share_an_id_are_one_document(spark):
    rows = [(9, "a b c d e"), (9, "v w x y z"), (3, "v w x y z"), (4, "a b c d e"), (4, "a b c d e")]
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == 5 and {r["component_id"] for r in got} == {3}


def test_long_texts_are_hashed_in_runs(monkeypatch):
    text = "one two three four five six seven " * 40
    whole = simhash.shingle_hashes(text, 3)
    runs = simhash._word_runs
    monkeypatch.setattr(simhash, "_word_runs", lambda t: runs(t, 10))
    assert simhash.shingle_hashes(text, 3).tolist() == whole.tolist()


def made_up_vectors(n: int = 400, width: int = 16) -> list[tuple]:
    """Random vectors, clusters of different tightness, equal ones, and ones without a direction."""
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, width))
    v = np.concatenate([rng.normal(size=(n, width)), np.repeat(centres, 8, 0) + 0.25 * rng.normal(size=(320, width))])
    v = np.concatenate([v, np.repeat(v[:1] * 3, 30, 0)]).astype(np.float32)
    rows = [(int(i) + 10, x.tolist(), "x", 1) for i, x in zip(rng.permutation(len(v)), v, strict=True)]
    odd = [None, [0.0] * width, [float("nan")] + [1.0] * (width - 1), [None] + [1.0] * (width - 1), [float("inf")] * width, [1.0], []]
    return rows + [(5000 + k, x, "x", 1) for k, x in enumerate(odd)]


@pytest.mark.parametrize("tile_rows", [2048, 9])
def test_cap_filters_find_the_links(spark, monkeypatch, tile_rows):
    monkeypatch.setattr(cap_filters, "TILE_ROWS", tile_rows)
    monkeypatch.setattr(cap_filters, "FILTER_ROWS", 100)
    rows = made_up_vectors()
    got = {r["vec_id"]: r for r in cap_filters.near_duplicates(spark.createDataFrame(rows, VECTORS), 0.9).collect()}
    good = [(i, x) for i, x, *_ in rows if i < 5000]
    ids, v = np.array([i for i, _ in good]), np.array([x for _, x in good], np.float64)
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    linked = v @ v.T >= 0.9
    np.fill_diagonal(linked, False)
    found = np.array([got[i]["n_links"] for i in ids])
    assert (found <= linked.sum(1)).all() and found.sum() >= 0.995 * linked.sum() > 1000
    labels = smallest_reachable(ids.tolist(), [(int(ids[a]), int(ids[b])) for a, b in zip(*np.nonzero(linked), strict=True)])
    assert np.mean([got[i]["component_id"] == labels[i] for i in labels]) > 0.99
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in got.values())
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i, *_ in rows if i >= 5000)
    assert len(got) == len(rows)


def test_vector_operators_on_no_vectors(spark):
    none = spark.createDataFrame([], VECTORS)
    assert cap_filters.near_duplicates(none).count() == 0
    assert nearest.nearest_neighbours(none, none).count() == 0
    odd = spark.createDataFrame([(1, None, "x", 1)], VECTORS)
    assert [tuple(r) for r in cap_filters.near_duplicates(odd).collect()] == [(1, 0, 1, True)]


@pytest.mark.parametrize("query_rows", [4096, 7])
def test_nearest_neighbours_are_exact(spark, monkeypatch, query_rows):
    monkeypatch.setattr(nearest, "QUERY_ROWS", query_rows)
    monkeypatch.setattr(nearest, "GROUP_ROWS", 100)
    rows = made_up_vectors()
    vectors = spark.createDataFrame(rows, VECTORS)
    got = nearest.nearest_neighbours(vectors.where("vec_id % 20 = 0"), vectors, k=5).collect()
    good = {i: np.array(x, np.float64) for i, x, *_ in rows if i < 5000}
    expected = {}
    for q in (i for i in good if i % 20 == 0):
        scores = sorted((-round(float(good[q] @ x), 9), i) for i, x in good.items() if i != q)[:5]
        expected |= {(q, k + 1): (i, -s) for k, (s, i) in enumerate(scores)}
    assert {(r["query_id"], r["rank"]): (r["vec_id"], round(r["score"], 9)) for r in got} == expected


def test_fewer_candidates_than_asked_for(spark):
    vectors = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 1.0]), (3, [0.0, 1.0])], "vec_id long, embedding array<float>")
    got = nearest.nearest_neighbours(vectors.where("vec_id = 1"), vectors)
    assert [tuple(r) for r in got.orderBy("rank").collect()] == [(1, 1, 2, 1.0), (1, 2, 3, 0.0)]


def test_vectors_of_every_length_are_searched(spark):
    rows = [(k, [1.0, k / 100, 0.0]) for k in range(6)] + [(10 + k, [1.0, 0.0, k / 100, 0.0, 0.5]) for k in range(3)]
    vectors = spark.createDataFrame([*rows, (20, [3.0]), (21, None)], "vec_id long, embedding array<float>")
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in cap_filters.near_duplicates(vectors).collect()}
    expected = {k: (5, 0, k == 0) for k in range(6)} | {10 + k: (2, 10, k == 0) for k in range(3)}
    assert got == expected | {20: (0, 20, True), 21: (0, 21, True)}
    near = nearest.nearest_neighbours(vectors.where("vec_id in (0, 10, 20)"), vectors, k=2).collect()
    assert {(r["query_id"], r["rank"], r["vec_id"]) for r in near} == {(0, 1, 1), (0, 2, 2), (10, 1, 11), (10, 2, 12)}


@pytest.mark.parametrize("width", [16, 64, 384])
@pytest.mark.parametrize("rows", [10**5, 10**8, 10**10])
def test_filters_find_links_at_every_size(width, rows):
    filters, rng, pairs = cap_filters.CapFilters(rows, width, cosine=0.9), np.random.default_rng(8), 300
    a = cap_filters.directions(rng.normal(size=(pairs, width)))
    aside = rng.normal(size=(pairs, width))
    b = 0.9 * a + 0.19**0.5 * cap_filters.directions(aside - (aside * a).sum(1)[:, None] * a)
    found = [len(np.intersect1d(x, y)) > 0 for x, y in zip(filters.of(a), filters.of(b), strict=True)]
    assert np.mean(found) >= 0.98
