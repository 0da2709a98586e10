"""The chain from documents to packed sequences, on rows made up for this test."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lendwise.session import scratch_path

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, lines_removed string, kept string, score string"


def page(rng: random.Random, lines: int = 8) -> list[str]:
    return [" ".join(f"w{rng.randrange(3000)}" for _ in range(12)) for _ in range(lines)]


@pytest.fixture(scope="module")
def corpus() -> tuple[dict, dict[str, set[int]], str]:
    """Texts by id, the ids of each kind, and a benchmark passage."""
    rng = random.Random(11)
    texts: dict = {i: "\n".join(page(rng)) for i in range(240)}
    kinds = {"toxic": set(range(0, 240, 4))}
    for i in kinds["toxic"]:  # a mild insult stands for toxic texts
        texts[i] = texts[i].replace("\n", " idiot\n")
    original = page(rng, 20)
    texts[300] = "\n".join(original)
    kinds["copies"] = set(range(301, 309))
    for i in kinds["copies"]:  # two edited lines are all that line dedup leaves of such a copy
        texts[i] = "\n".join(f"{line} edited{i}" if k in (3, 12) else line for k, line in enumerate(original))
    passage = " ".join(page(rng, 3))
    kinds["leaked"] = {401, 402}
    texts |= {401: f"{passage}\n{page(rng, 1)[0]}", 402: f"{page(rng, 1)[0]}\n{passage} end"}
    texts |= {500: None, 501: "", 502: " \n ", 503: "one"}
    return texts, kinds, passage


def write_tables(spark, rows: list[tuple], labels: list[tuple], items: list[tuple]) -> str:
    folder = scratch_path(spark, "pipeline-test")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_all_stages(spark, corpus):
    texts, kinds, passage = corpus
    rows = [(i, t, "en", None, None if t is None else len(t), "x", "y", "z") for i, t in texts.items()]
    rows += [r for r in rows if r[0] in (1, 500)]  # repeated rows
    labels = [(i, None, int(i in kinds["toxic"])) for i in range(240)]
    folder = write_tables(spark, rows, labels, [(1, passage), (2, None)])
    docs, left = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        before = docs.columns
        docs = corpus_pipeline.written(stage(spark, docs, folder), "stage")
        if name != "packing":
            assert docs.columns == before
            assert docs.filter("lines_removed = 'x' and kept = 'y' and score = 'z'").count() == docs.count()
        left[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    clean = set(texts) - set().union(*kinds.values())
    assert len(left["toxicity"] & kinds["toxic"]) <= 3 and clean <= left["toxicity"]
    assert kinds["copies"] <= left["line dedup"] and clean <= left["line dedup"]
    assert not left["near duplicates"] & kinds["copies"] and clean <= left["near duplicates"]
    assert not left["benchmark decontamination"] & kinds["leaked"] and clean <= left["benchmark decontamination"]
    assert left["packing"] == left["benchmark decontamination"]
    assert docs.filter("doc_id = 1").groupBy("piece").count().filter(F.col("count") != 2).count() == 0


def test_no_documents(spark):
    folder = write_tables(spark, [], [], [])
    assert corpus_pipeline.run(spark, folder).count() == 0
