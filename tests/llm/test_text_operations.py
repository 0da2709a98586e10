"""Text operations against brute force, round trips and held-out labels, on rows made up for these tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendwise.llm import (
    contamination,
    fingerprints,
    line_dedup,
    near_duplicates,
    packing,
    passage_dedup,
    token_counts,
    token_files,
    toxicity,
    url_filter,
)
from lendwise.llm.tokens import tokenizer_path
from lendwise.session import scratch_path

WORDS = re.compile(r"[^\x20\x09-\x0d]+")
SCHEMA = "doc_id bigint, text string, n_words string, component string"
ODD = [None, "", "   ", "\n\n", "one", "One two\n", "<|endoftext|> a<|endoftext|>b", "日本語 テスト　中", "é É. a\xa0b", "x" * 30_000, "don't  stop,\r\nnow 12 345"]


def corpus() -> list[tuple]:
    """Random texts, exact copies, light and heavy edits of one text, shared passages, and odd texts."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6))) for _ in range(400)]
    write = lambda n: "\n".join(" ".join(rng.choice(vocabulary) for _ in range(min(25, n - i))) for i in range(0, n, 25))
    base, passage = write(150), write(30)
    texts = [write(rng.randint(1, 200)) for _ in range(60)] + [base] * 5 + [passage + "\n" + write(60) for _ in range(12)]
    for edits in [1, 1, 2, 2, 3, 5, 8] * 4:
        words = base.split(" ")
        for _ in range(edits):
            words[rng.randrange(len(words))] = "edited"
        texts.append(" ".join(words))
    texts += ODD
    rng.shuffle(texts)
    return [(i * 3, t, "a column with a clashing name", None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return corpus()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df) -> dict:
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_token_counts_are_those_of_the_tokenizer(docs, rows, empty):
    from tokenizers import Tokenizer

    path = tokenizer_path("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    want = {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t, *_ in rows}
    got = by_id(token_counts.count_tokens(docs, path))
    assert {i: x[1] for i, x in got.items()} == want
    assert all(x == (len((t or "").encode()), want[i], want[i] > 512) for i, t, *_ in rows for x in (got[i],))
    assert token_counts.count_tokens(empty, path).count() == 0


def test_token_files_round_trip_and_detect_damage(spark, docs, rows, empty, tmp_path):
    from tokenizers import Tokenizer

    path = tokenizer_path("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    folder = scratch_path(spark, "token-file-test")
    files = token_files.write_token_files(docs, folder, path, end_id=1)
    got, start = by_id(token_files.read_token_files(files, folder)), 0
    for i, t, *_ in rows:
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids + [1]
        assert got[i] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    store, at = token_files.file_system(folder)
    raw = bytearray(store.open_input_file(f"{at}/{files.first().file}").read())
    raw[6] ^= 255  # deliberately corrupted for this test
    (tmp_path / "damaged").write_bytes(raw)
    with pytest.raises(Exception):
        token_files.FrameReader(store.open_input_file(str(tmp_path / "damaged"))).frame(0)
    assert token_files.read_token_files(token_files.write_token_files(empty, folder, path, 1), folder).count() == 0


def test_packing_places_every_piece_once(docs, rows, empty):
    path = tokenizer_path("byte_bpe_50k.json")
    got = packing.pack_documents(docs, path, capacity=256, block=64).toPandas().sort_values(["sequence_id", "offset"])
    ends = got.groupby("sequence_id").length.cumsum()
    assert (ends - got.length == got.offset).all() and ends.max() <= 256
    assert got.sequence_id.nunique() <= 1.05 * -(-got.length.sum() // 256) + 1
    pieces = got.sort_values(["doc_id", "piece"])
    assert set(pieces.doc_id) == {r[0] for r in rows}
    assert (pieces[pieces.piece > 0].length == 256).all()
    assert (pieces.groupby("doc_id").length.cumsum() - pieces.length == pieces.start).all()
    assert packing.pack_documents(empty, path).count() == 0


def test_near_duplicates_are_the_components_of_all_similar_pairs(docs, rows, empty):
    sets = {}
    for i, t, *_ in rows:
        w = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    least = {i: i for i in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] & sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != least[b]
            least[a] = least[b] = low
    got = by_id(near_duplicates.near_duplicates(docs))
    assert got == {i: (len(s), least[i], least[i] == i) for i, s in sets.items()}
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_passages_go_where_an_earlier_document_has_them(docs, rows, empty):
    first, got = {}, by_id(passage_dedup.drop_repeated_passages(docs))
    for i, t, *_ in rows:
        w = WORDS.findall(t or "")
        gone = set()
        for k in range(len(w) - 12):
            if first.setdefault(tuple(w[k : k + 13]), i) < i:
                gone.update(range(k, k + 13))
        assert got[i] == (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    assert passage_dedup.drop_repeated_passages(empty).count() == 0


def test_passages_are_equal_whatever_white_space_parts_their_words(spark):
    words = [f"word{i}" for i in range(30)]
    changed = words[:15] + ["other"] + words[16:]
    texts = [(1, " ".join(words)), (2, "\n".join(words)), (3, "\t \r\n".join(["new", *words, "end"])), (4, " \x0b".join(changed)), (4, " \x0b".join(changed))]
    got = passage_dedup.drop_repeated_passages(spark.createDataFrame(texts, "doc_id int, text string")).collect()
    rest = (4, 30, 29, "other")
    assert sorted(tuple(r) for r in got) == [(1, 30, 0, " ".join(words)), (2, 30, 30, ""), (3, 32, 30, "new end"), rest, rest]


def test_rows_without_a_key_or_with_a_repeated_one(spark):
    text = " ".join(f"word{i}" for i in range(30))
    table = spark.createDataFrame([(None, text), (None, text), (7, text), (7, text), (8, text), (8, None)], "doc_id int, text string")
    order = lambda rows: sorted((tuple(r) for r in rows), key=str)
    assert order(near_duplicates.near_duplicates(table).collect()) == order(
        [(None, 26, None, True)] * 2 + [(7, 26, 7, True)] * 2 + [(8, 26, 7, False), (8, 0, 8, True)]
    )
    assert order(passage_dedup.drop_repeated_passages(table).collect()) == order(
        [(None, 30, 0, text)] * 2 + [(7, 30, 0, text)] * 2 + [(8, 30, 30, ""), (8, 0, 0, "")]
    )


def test_repeated_lines_go_and_unique_lines_stay(docs, rows, empty):
    got = {r.doc_id: r for r in line_dedup.drop_repeated_lines(docs).collect()}
    seen: set[str] = set()
    for i, t, *_ in rows:
        assert got[i].n_words == "a column with a clashing name"
        if t is None:
            assert got[i].text is None
            continue
        old, new = t.split("\n"), got[i].text.split("\n")
        assert all(line in seen for line in old if line not in new)
        assert not [line for line in new if len(line.split()) >= 20 and line in seen]
        seen.update(old)
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def test_a_passage_goes_though_older_texts_hold_its_lines_singly(spark):
    lines = [" ".join(f"w{i}x{k}" for k in range(12)) for i in range(5)]
    passage = "\n".join(lines)
    texts = [f"before {i}\n{line}\nafter {i}" for i, line in enumerate(lines)] + [f"first\n{passage}\nend", f"second\n{passage}\nlast"]
    got = by_id(line_dedup.drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")))
    assert got == dict(enumerate([(t, 0) for t in texts[:-1]] + [("second\nlast", 5)]))


def test_every_place_of_a_repeated_passage_goes(spark):
    long = " ".join(f"word{i}" for i in range(60))
    rng = random.Random(8)
    lines = [" ".join([f"line{i}"] * rng.choice([1, 3, 6, 9, 15, 25])) for i in range(12)] + [" "]
    texts = [long, f"one\n{long}\ntwo\n{long}\nthree"] + ["\n".join(rng.choices(lines, k=rng.randint(1, 25))) for _ in range(150)]
    got = by_id(line_dedup.drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")))
    runs: set[tuple] = set()  # those of 20 words or more in the texts so far
    for i, text in enumerate(texts):
        old = text.split("\n")
        filled = [k for k, line in enumerate(old) if line.split()]
        own = {(a, b): tuple(old[k] for k in filled[a:b]) for a in range(len(filled)) for b in range(a + 1, len(filled) + 1)}
        own = {x: run for x, run in own.items() if sum(len(line.split()) for line in run) >= 20}
        gone = {k for (a, b), run in own.items() if run in runs for k in filled[a:b]}
        assert got[i] == ("\n".join(line for k, line in enumerate(old) if k not in gone), len(gone))
        runs.update(own.values())


def test_contamination_finds_every_benchmark_window(spark, docs, rows, empty):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    source = next(t for _, t, *_ in rows if t and len(t.split()) > 60)
    items = [(1, " ".join(source.split()[5:30])), (2, "One, TWO"), (10, None), (3, "words that no text has"), (None, "one")]
    phrases = [(i, tuple(w[k : k + 13])) for i, t in items for w in (words(t),) if w for k in range(max(1, len(w) - 12))]
    found = contamination.find_contamination(docs, spark.createDataFrame(items, "item_id int, text string"))
    got = by_id(found)
    for i, t, *_ in rows:
        w, hit, named = words(t), set(), set()
        for item, phrase in phrases:
            for k in range(len(w) - len(phrase) + 1):
                if tuple(w[k : k + len(phrase)]) == phrase:
                    hit.update(range(k, k + len(phrase)))
                    named |= {str(item)} - {"None"}
        ids = hashlib.sha256(",".join(sorted(named)).encode()).hexdigest()
        assert got[i] == (len(w), len(hit), len(named), ids, len(hit) > 0 and 20 * len(hit) >= len(w))
    assert contamination.find_contamination(empty, spark.createDataFrame(items, "item_id int, text string")).count() == 0


def test_proximity_matches_have_every_term_near(spark):
    rng = random.Random(4)
    texts = ["x b c d", "x q q d", "x c b d", "b x a d c", "x b b d"] + [" ".join(rng.choices("abcdx", k=9)) for _ in range(60)]
    phrases = [tuple("xbcd"), tuple("xbab"), tuple("aacx")]
    docs = spark.createDataFrame([(i, 0, t) for i, t in enumerate(texts)], "key int, version bigint, text string")
    found = contamination.find_phrases(docs, spark.createDataFrame([(list(p),) for p in phrases], "phrase array<string>"), slop=1)
    count = {x: sum(t.split().count(x) for t in texts) for x in "abcdx"}
    want = set()
    for phrase in phrases:
        anchor = min(range(4), key=lambda o: (count[phrase[o]], o))
        for i, words in enumerate(t.split() for t in texts):
            for start in (p - anchor for p, x in enumerate(words) if x == phrase[anchor]):
                near = [[p for p, x in enumerate(words) if x == phrase[o] and abs(p - start - o) <= 1] for o in range(4)]
                if any(len(set(places)) == 4 for places in itertools.product(*near)):
                    want.add((i, phrase, start + 1, start >= 0 and tuple(words[start : start + 4]) == phrase))
    assert {(r.key, tuple(r.phrase), r.start, r.exact) for r in found.collect()} == want


def test_fingerprints_follow_the_text(docs, rows, empty):
    got = {r.doc_id: r for r in fingerprints.compare_edited(docs).collect()}
    assert len(got) == len(rows)
    texts = [(i, t or "") for i, t, *_ in rows]
    prints: dict[str, str] = {}
    for n, (i, t) in enumerate(texts):
        edited = t[: len(t) - len(t) // 2] + texts[(n + 1) % len(texts)][1][: len(t) // 2]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and got[i].n_chars == len(t)
        assert prints.setdefault(t, got[i].fingerprint) == got[i].fingerprint
    assert np.mean([r.near_edited for r in got.values()]) > np.mean([r.near_next for r in got.values()])
    assert fingerprints.compare_edited(empty).count() == 0


def test_toxicity_on_held_out_texts(spark, empty):
    """Mild insults stand for toxic texts; all sentences are made up for this test."""
    rng = random.Random(3)
    plain = ["table", "river", "window", "garden", "yellow", "paper", "slowly", "reading", "music", "winter"]
    rows = []
    for i in range(600):
        words = rng.choices(plain, k=30)
        if i % 4 == 0:
            words[rng.randrange(30)] = rng.choice(["idiot", "moron"])
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.fit_toxicity(table.drop("toxic"), table.filter(~toxicity.held_out()).select("doc_id", "toxic"))
    scored = model.score(table).filter(toxicity.held_out())
    wrong = scored.filter((F.col("score") >= 0.7) != (F.col("toxic") == 1)).count()
    assert wrong <= 0.02 * scored.count()
    odd = model.score(spark.createDataFrame([(1, None), (2, "")], "doc_id bigint, text string")).collect()
    assert odd[0].score == odd[1].score and 0 <= odd[0].score <= 1
    assert toxicity.fit_toxicity(empty, table.select("doc_id", "toxic").limit(0)).score(empty).count() == 0


def test_url_rules_and_templates(spark):
    cases = {
        "https://WWW.Example.com/en/1": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
        "http://example.com": ("example.com", "", None, "allow"),
        "a://x.net/es/1?u=b://c.com/": ("x.net", "/es/1", "net/es/", "block"),
        "notanet.org/es/": ("", "", None, "allow"),
        "http://shop.org/a/1#x": ("shop.org", "/a/1", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(cases)], "page_id bigint, url string, host string")
    assert by_id(url_filter.judge_urls(pages, url_filter.RULES)) == dict(enumerate(cases.values()))
    rules = [("block", f"bad.org/p/{i}") for i in range(10, 40)]  # most pages of one template are known as bad
    bad = spark.createDataFrame([(i, f"http://bad.org/p/{i}") for i in range(10, 42)], "page_id bigint, url string")
    assert url_filter.judge_urls(bad, rules).filter("verdict = 'allow'").count() == 0
    assert url_filter.judge_urls(pages.limit(0), url_filter.RULES).count() == 0


def test_templates_without_labels_follow_their_branch(spark):
    paths = [f"/ads/old/{i}" for i in range(40)] + [f"/ads/new/{i}" for i in range(30)] + [f"/news/{i}" for i in range(40)] + [f"/help/{i}" for i in range(30)]
    pages = spark.createDataFrame([(i, f"http://shop.org{p}") for i, p in enumerate(paths)], "page_id int, url string")
    labels = spark.createDataFrame([(i, p.startswith("/ads")) for i, p in enumerate(paths) if "old" in p or "news" in p], "page_id int, bad boolean")
    got = by_id(url_filter.judge_urls(pages, [], labels=labels))
    assert {i: x[-1] for i, x in got.items()} == {i: "block" if p.startswith("/ads") else "allow" for i, p in enumerate(paths)}


def test_result_columns_replace_columns_of_their_name(spark):
    """A stage may be applied to what it returned before."""
    table = spark.createDataFrame([(1, "some text", "old", "old"), (2, None, None, None)], "doc_id long, text string, score string, lines_removed string")
    model = toxicity.ToxicityModel(np.zeros(toxicity.FEATURES), 0.0)
    assert [r["score"] for r in model.score(table).collect()] == [0.5, 0.5]
    assert [r["lines_removed"] for r in line_dedup.drop_repeated_lines(table).collect()] == [0, 0]


def test_cut_between_margins():
    cut = lambda margins, toxic: toxicity.best_cut(np.array(margins), np.array(toxic), np.ones(len(toxic)))
    assert cut([3.0, 2.0, -1.0, -2.0], [1, 1, 0, 0]) == 0.5
    assert cut([3.0, 2.0, 2.0, -2.0], [1, 1, 0, 0]) == 0.0  # equal margins stay together
    assert cut([1.0, 1.0], [1, 1]) == 0.5


def test_rare_features_stay_on_the_executors(spark):
    rows = spark.createDataFrame([(1, 0, [7, 3]), (1, 1, [3]), (0, 1, [3, 9]), (0, 0, [9, 5])], "toxic int, fold int, features array<int>")
    features, texts_with = toxicity.texts_with_features(rows, folds=2, least=2)
    assert features.tolist() == [3, 9]
    assert texts_with.tolist() == [[[0, 1], [1, 0]], [[1, 1], [1, 0]]]
