"""Searches and whitening against brute force, on rows made up for these tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendwise.llm import product_search, ranked_search, whitening

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
ODD = [None, "", " ,.\n", "İstanbul ÉCOLE école", "one", "One. TWO_two", "日本語 テスト", "a " * 30_000]


def terms(text: str | None) -> Counter:
    return Counter(t.translate(SMALL) for t in TERMS.findall(text or ""))


def ranked(docs: list[tuple], items: list[tuple], k: int) -> set[tuple]:
    counts = [(i, terms(t)) for i, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
    out = set()
    for item, text in set(items):
        scores = []
        for i, c in counts:
            m = 25 + 75 * c.total() * n_docs // n_terms if c else 0
            score = sum(n * weight(t) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, n in terms(text).items() if t in c)
            if score > 0 and i is not None:
                scores.append((-score, i))
        out |= {(item, r, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return out


@pytest.fixture(scope="module")
def texts() -> tuple[list, list]:
    rng = random.Random(3)
    words = [rng.choice("abcdefghijkl") * rng.randint(1, 3) + rng.choice("xyz") for _ in range(90)]
    write = lambda n: " ".join(rng.choice(words) for _ in range(n))
    copy = write(40)
    docs = [write(rng.randint(1, 80)) for _ in range(150)] + [copy] * 60 + ODD
    rng.shuffle(docs)
    rows = [(i * 7 - 300, t) for i, t in enumerate(docs)]
    items = [(i, write(rng.randint(1, 12))) for i in range(12)] + [(50, copy), (51, None), (52, "école ONE one"), (50, copy), (None, "two")]
    return rows + rows[:5] + [(None, copy)], items


@pytest.mark.parametrize("block_bytes", [1 << 22, 200])
def test_ranked_search(spark, texts, block_bytes, monkeypatch):
    monkeypatch.setattr(ranked_search, "SCORES", 2000)
    docs, items = texts
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int").repartition(5)
    asked = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, rank string")
    found = [tuple(r) for r in ranked_search.search_documents(frame, asked, 7, block_bytes=block_bytes).collect()]
    assert Counter(found) == Counter(ranked(docs, items, 7))


def test_ranked_search_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.search_documents(docs, items).count() == 1
    assert ranked_search.search_documents(docs.limit(0), items).count() == 0
    assert ranked_search.search_documents(docs, items.limit(0)).count() == 0
    assert ranked_search.search_documents(docs.filter("text IS NULL"), items).columns == ["item_id", "rank", "doc_id", "score"]


def vectors() -> list[tuple]:
    """Clusters with exact copies, near copies, scaled copies and far vectors, then odd ones."""
    rng = np.random.default_rng(1)
    base = rng.normal(size=(30, 12))
    rows = [base[i % 30] * rng.choice([1, 1, 1.01, 0.5, 3]) + rng.normal(size=12) * rng.choice([0, 0.01, 1]) for i in range(1500)]
    odd = [None, [], [None, 1.0], [float("nan")] * 12, [1.0, float("inf")], [0.0] * 12, [2.0, -1.0, 5.0]]
    rows = [(i, [float(x) for x in r]) for i, r in enumerate(rows)] + [(2000 + 20 * i, v) for i, v in enumerate(odd)]
    return rows + rows[:3] + [(None, [9.0] * 12)]


def largest(rows: list[tuple], every: int, k: int) -> Counter:
    usable = [(i, v) for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    table = np.array([[math.floor(1024 * x) for x in v] + [0] * (12 - len(v)) for _, v in usable])
    ids = np.array([i for i, _ in usable])
    out = Counter()
    for i in {i for i in ids.tolist() if i % every == 0}:
        others = ids != i
        scores = table[others] @ table[ids == i][0]
        order = np.lexsort((ids[others], -scores))[:k]
        out.update((i, r, int(ids[others][j]), int(scores[j])) for r, j in enumerate(order, 1))
    return out


@pytest.mark.parametrize("cells", [1 << 19, 1500])
def test_largest_products(spark, monkeypatch, cells):
    monkeypatch.setattr(product_search, "CELLS", cells)
    rows = vectors()
    frame = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, score string").repartition(4)
    found = product_search.largest_products(frame, F.col("vec_id") % 20 == 0, 6)
    assert Counter(map(tuple, found.collect())) == largest(rows, 20, 6)
    assert product_search.largest_products(frame.limit(0), F.lit(True)).count() == 0


def test_whitening(spark):
    rng = np.random.default_rng(2)
    mixed = rng.normal(size=(900, 10)) @ rng.normal(size=(10, 10)) + 5
    usable = [(i, r) for i, r in enumerate(mixed.tolist())] + [(0, mixed[0].tolist()), (None, mixed[1].tolist())]
    odd = [(7000, None), (7001, []), (7002, [None] * 10), (7003, [float("nan")] * 10), (7004, [1.0])]
    frame = spark.createDataFrame([(i, v, 0) for i, v in usable + odd], "vec_id long, embedding array<double>, n int").repartition(20)
    found = whitening.whiten(frame, 4, offset=1000).collect()
    table = np.floor(1024 * np.array([v for _, v in usable])) + 1000
    centred = table - table.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(table))
    values, directions = values[::-1], directions[:, ::-1]
    expected = centred @ directions / np.sqrt(values)
    assert len(found) == 4 * len(usable)
    assert max(r["identity_error"] for r in found) < 1e-9
    place = {i: n for n, (i, _) in enumerate(usable)}
    sums = table.sum(axis=0)
    for r in found:
        row, c = place[r["vec_id"]], r["component"] - 1
        assert math.isclose(abs(r["whitened"]), abs(expected[row, c]), abs_tol=1e-7)
        assert math.isclose(r["explained"], values[c] / values.sum(), rel_tol=1e-9)
        assert int(r["deviation"]) == sum(int(x) ** 2 for x in len(table) * table[row] - sums)


def test_whitening_without_spread(spark):
    rows = [(i, [1.0, 2.0, float(i % 2)]) for i in range(6)]
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert {(r["component"], r["whitened"] and round(abs(r["whitened"]), 9)) for r in found} == {(1, 1.0), (2, None), (3, None)}
    same = whitening.whiten(spark.createDataFrame([(1, [3.0, 4.0])] * 3, "vec_id long, embedding array<float>")).collect()
    assert len(same) == 6 and all(r["whitened"] is None and r["identity_error"] is None for r in same)
    assert whitening.whiten(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


@pytest.mark.parametrize("seed", range(40))
def test_directions_of_small_matrices(seed):
    """Whole numbers give repeated singular values, zeros and matrices that fall apart into blocks."""
    rng = np.random.default_rng(seed)
    width = int(rng.integers(1, 12))
    rows = rng.integers(-2, 3, size=(int(rng.integers(1, 20)), width)).astype(float)
    r = np.linalg.qr(np.vstack([np.zeros((width, width)), rows]), mode="r")
    values, directions = whitening.principal_directions(r, width)
    square = rows.T @ rows
    top = max(values[0], 1.0)
    assert np.allclose(values, np.linalg.eigvalsh(square)[::-1], atol=1e-10 * top)
    some = directions[values > 1e-20 * top]
    assert np.allclose(some @ some.T, np.eye(len(some)), atol=1e-8)
    assert np.allclose(square @ some.T, some.T * values[: len(some)], atol=1e-8 * top)
