"""Benchmark overlaps, manifest proofs and source divergence against brute force, on small made-up rows."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidemark.llm import divergence, manifest, overlap
from tidemark.llm.words import SEGMENT, split_words

SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
LARGE_ID = (1 << 60) + 1


def _words(text, letters):
    return re.findall(f"[{letters}\x80-\U0010ffff]+", (text or "").translate(SMALL))


@pytest.fixture
def small_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


# ------------------------------------------------------------------ overlaps

def _overlaps(texts, items, window):
    """Words of each text, those in an occurrence of a window, and the items with such windows."""
    windows = {}
    for item, text in items:
        words = _words(text, "0-9a-z")
        size = min(window, len(words))
        for at in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[at:at + size]), set()).add(item)
    result = []
    for text in texts:
        words, hit, found = _words(text, "0-9a-z"), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(words) - size + 1):
                held = windows.get(tuple(words[at:at + size]), ())
                found.update(held)
                hit.update(range(at, at + size) if held else ())
        result.append((len(words), len(hit), sorted(found)))
    return result


@pytest.mark.parametrize("block_words", [10_000, 60])
def test_overlaps_equal_a_search_for_every_window(spark, small_batches, block_words):
    rng = np.random.default_rng(4)
    text = lambda n: " ".join(rng.choice(["a", "B", "c1", "é"], n))
    items = [(str(i), text(n)) for i, n in enumerate([0, 1, 3, 4, 4, 5, 6, 9, 30, 30, 60])][2:]
    items += [("none", None), ("marks", " ,.; "), ("copy", items[0][1])]
    texts = [text(int(n)) for n in rng.integers(0, 60, 60)] + [None, "", " . ", "x, " + items[-4][1].upper() + "!"]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, texts[0]), (LARGE_ID, texts[1]), (3, texts[3]), (3, texts[4])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    table = spark.createDataFrame(items, "item_id string, text string")
    got = overlap.find_overlaps(docs, table, window=5, block_words=block_words).collect()
    want = _overlaps([t for _, t in rows], items, 5)
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got), key=repr) == sorted(
        ((i, *w) for (i, _), w in zip(rows, want)), key=repr)
    assert any(w[1] for w in want) and any(not w[1] for w in want)


def test_long_items_are_cut_without_losing_a_window(spark, monkeypatch):
    monkeypatch.setattr(overlap, "PIECE_WORDS", 12)
    words = [f"w{i}" for i in range(50)]
    docs = spark.createDataFrame([(i, " ".join(words[i:i + 10])) for i in range(41)], "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    assert {r.n_hit for r in overlap.find_overlaps(docs, items).collect()} == {10}


def test_overlaps_are_cut_out_or_the_document_goes(spark):
    item = "one two three four five"
    texts = {0: "Keep this. One, two; THREE four five! And this text, which goes on for a while", 1: f"{item} x", 2: "no overlap",
             3: None, 4: f"a b c d e f g h i j k l m n o p q r s t {item}"}
    docs = spark.createDataFrame([(i, t, "s") for i, t in texts.items()], "doc_id long, text string, spans string")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = overlap.find_overlaps(docs, items, window=5)
    left = overlap.remove_overlaps(docs, found, most_share=0.4)
    assert left.columns == docs.columns
    assert {r.doc_id: r.text for r in left.collect()} == {
        0: "Keep this. ! And this text, which goes on for a while", 2: texts[2], 3: None, 4: texts[4][:-len(item)]}


def test_no_documents_or_no_items(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    assert overlap.find_overlaps(docs.limit(0), items).count() == 0
    assert overlap.find_overlaps(docs, items.limit(0)).first().n_hit == 0


def test_long_texts_are_split_between_words():
    text = b"ab " * (SEGMENT // 2) + b"c" * (2 * SEGMENT) + b" d"
    assert [w for piece in split_words(text, overlap.WORD_BYTES) for w in piece] == text.split()


# ------------------------------------------------------------------ manifest

def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _tree(nodes):
    """Root of a list of digests, and for each the siblings on its way up."""
    paths, at = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + 16] for i in range(0, len(nodes), 16)]
        paths = [p + "".join(runs[k // 16][:k % 16] + runs[k // 16][k % 16 + 1:]) for p, k in zip(paths, at)]
        nodes, at = [_sha("".join(run)) for run in runs], [k // 16 for k in at]
    return nodes[0], paths


def test_proofs_equal_a_tree_built_by_hand(spark):
    # Sources with one row, with less than a run, with a run and one row more, and with more than a stored block.
    rows = [(i, source, f"text {i}") for source, n in (("b", 1), ("é", 5), ("a", 17), (None, 300), ("", 16)) for i in range(n)]
    rows += [(900 + i, f"s{i:02}", None) for i in range(20)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, source string, text string, tree string")
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    leaves = {s: [_sha("".join(map(field, r))) for r in sorted(r for r in rows if r[1] == s)] for s in sources}
    trees = {s: _tree(leaves[s]) for s in sources}
    root, tops = _tree([trees[s][0] for s in sources])
    want = {leaf: (trees[s][0], root, path + top) for s, top in zip(sources, tops) for leaf, path in zip(leaves[s], trees[s][1])}
    proofs = manifest.manifest(docs, ["doc_id", "source", "text"])
    checked = proofs.withColumns({"way": manifest.siblings(F.col("path")), "same": manifest.fold(F.col("leaf"), F.col("path")),
                                  "other": manifest.fold(F.sha2(F.lit("x"), 256), F.col("path"))}).collect()
    assert {r.leaf: (r.subroot, r.root, r.way) for r in checked} == want and len(checked) == len(rows)
    assert {r.same for r in checked} == {root} and root not in {r.other for r in checked}


def test_manifest_of_equal_rows_and_of_no_rows(spark):
    docs = spark.createDataFrame([(1, "s", "t"), (1, "s", "t"), (None, "s", None)], "doc_id long, source string, text string")
    proofs = manifest.manifest(docs, ["doc_id", "text"]).withColumn("same", manifest.fold(F.col("leaf"), F.col("path")))
    assert proofs.filter("same = root").count() == 3 and proofs.select("leaf").distinct().count() == 2
    assert manifest.manifest(docs.limit(0), ["doc_id", "text"]).count() == 0


def test_values_cannot_move_between_fields(spark):
    rows = spark.createDataFrame([("1:", "a"), ("1", ":a"), ("", None), (None, "")], "a string, b string")
    assert rows.select(manifest.row_digest([F.col("a"), F.col("b")])).distinct().count() == 4


# ------------------------------------------------------------------ divergence

def test_divergence_equals_exact_sums_over_all_terms(spark, small_batches, monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK_POSTINGS", 20)
    rng = np.random.default_rng(8)
    terms = ["a", "B", "b", "c", "dé", "漢字", "rare", "it's 4u"] + [f"t{chr(97 + i)}" for i in range(20)]
    rows = [(str(rng.choice(["en", "de"])), f"s{min(5, rng.geometric(0.4))}", " ".join(rng.choice(terms, rng.integers(0, 12))))
            for _ in range(150)]
    rows += [("en", "empty", ""), ("fr", "x", "one"), ("fr", "y", None), (None, None, "a a a"), *[("en", None, "a B rare")] * 3]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, value int")
    got = sorted(tuple(r) for r in divergence.audit_sources(docs, top_terms=4).collect())

    want = []
    rows = [tuple(v or "" for v in r) for r in rows]
    for lang in {r[0] for r in rows}:
        mine = [(source, _words(text, "a-z")) for of, source, text in rows if of == lang]
        seen = Counter(w for _, words in mine for w in set(words))
        kept = [w for w, n in seen.items() if n >= 3]
        counts = {s: Counter(w for of, words in mine for w in words if s in (of, all)) for s in {s for s, _ in mine} | {all}}

        def shares(source):
            total = sum(counts[source][w] for w in kept) + len(kept)
            return {w: 1 + 10 ** 9 * (counts[source][w] + 1) // total for w in kept}

        def add(source, part, values, top):
            ranked = sorted(values.items(), key=lambda v: (-v[1], v[0].encode()))[:top]
            want.extend((lang, source, part, item, value, i) for i, (item, value) in enumerate(ranked, 1))

        p = {source: shares(source) for source in counts}
        for s in set(p) - {all}:
            add(s, "pair", {t: sum((p[s][w] - p[t][w]) ** 2 // p[t][w] for w in kept) for t in set(p) - {all, s}}, None)
            add(s, "term", {w: (p[s][w] - q) ** 2 // q for w, q in p[all].items() if counts[s][w] and p[s][w] > q}, 4)
    assert got == sorted(want)


def test_divergence_of_no_documents(spark):
    assert divergence.audit_sources(spark.createDataFrame([], "lang string, source string, text string")).count() == 0


def test_shares_are_exact_beyond_64_bits():
    counts = np.array([1, 7 * 10 ** 14, 10 ** 15], np.int64)
    assert divergence.share(counts, np.int64(10 ** 15 + 1)).tolist() == [1 + 10 ** 9 * int(c) // (10 ** 15 + 1) for c in counts]


def _runs(texts):
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * len(texts), "source": ["web"] * len(texts), "text": texts})
    return [row for run in divergence._spill_runs(iter([batch])) for row in run.to_pylist()]


def test_word_runs_join_the_documents_of_a_block():
    text = " ".join("q" + str(i).translate(str.maketrans("0123456789", "abcdefghij")) for i in range(600_000))  # made-up words
    rows = _runs([text, text])
    assert len(rows) == 600_000 and all(r["count"] == r["docs"] == 2 for r in rows)


def test_word_runs_of_long_texts_equal_those_of_short_ones(monkeypatch):
    texts = [" The cat, the hat ", "", "the É日本 the-cat"]
    want = {"the": (4, 2), "cat": (2, 2), "hat": (1, 1), "É日本": (1, 1)}
    assert {r["term"]: (r["count"], r["docs"]) for r in _runs(texts)} == want
    monkeypatch.setattr(divergence, "BLOCK_BYTES", 5)
    found = {}
    for r in _runs(texts):
        count, docs = found.get(r["term"], (0, 0))
        found[r["term"]] = (count + r["count"], docs + r["docs"])
    assert found == want
