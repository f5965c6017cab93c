"""The corpus operators against brute force, exact round trips and held-out labels, on small rows."""

from __future__ import annotations

import hashlib
import os
import random
import time
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tidemark.llm import bpe, caps, jobs, mixing, neardup, pivots, quality, sharding, tokens, toxicity, webtext
from tidemark.llm.tables import connected_components
from tidemark.llm.words import shingles, stem_codes, word_hashes

DOC_SCHEMA = "doc_id long, text string, source string, shard string"
# Made-up texts: null, empty, white space, other scripts, marks next to each other, repeated rows.
ODD_TEXTS = [None, "", " \n\t ", "One", "it's  'S .'s don't!?  x", "naïve ÉCOLE é, 日本語 🎉🎉", "a " * 3000,
             "aaaaaaaaaaaaaaaaaaaa", "<|endoftext|> 12 3a", "same text here", "same text here"]


def _docs(spark, texts, source="s"):
    return spark.createDataFrame([(i, t, source, "x") for i, t in enumerate(texts)], DOC_SCHEMA)


@pytest.fixture(scope="module")
def odd_docs(spark):
    return _docs(spark, ODD_TEXTS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return _docs(spark, [])


def test_shards_have_near_equal_bytes_and_split_only_large_groups(spark):
    rng = np.random.default_rng(3)
    rows = [(i, int(n), "hot" if i % 3 == 0 else f"g{i // 2}") for i, n in enumerate(rng.integers(1, 200, 6000))]
    df = spark.createDataFrame([*rows, (6000, None, None)], "doc_id long, size long, text string")
    got = sharding.shard_by_bytes(df, 7, "size", "text", "doc_id").collect()
    assert sorted(r.doc_id for r in got) == list(range(6001))
    total = sum(r.size or 0 for r in got)
    for s in range(7):
        mine = [r for r in got if r.shard == s]
        assert abs(sum(r.size or 0 for r in mine) - total / 7) <= 0.005 * total / 7 + 400
        assert sorted(r.slot for r in mine) == list(range(len(mine)))
    assert len({r.shard for r in got if r.text == "hot"}) > 1
    cut = {r.text for r in got} - {"hot", None}
    assert sum(len({r.shard for r in got if r.text == t}) > 1 for t in list(cut)[:300]) <= 6


def test_shards_hold_whole_documents(spark, sf0001):
    placed = jobs.sharded_documents(spark, sf0001)
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    stored = spark.read.parquet(*placed.inputFiles())
    assert {"shard", "slot"} <= set(stored.columns)
    assert stored.select(docs.columns).exceptAll(docs).isEmpty() and stored.count() == docs.count() == placed.count()


def test_wavelet_matrix_answers_like_the_plain_sequence():
    ids = np.random.default_rng(1).integers(0, 300, 2000).astype(np.uint32)
    matrix = tokens.WaveletMatrix.build(ids, 9)
    assert (matrix.decode() == ids).all()
    assert [matrix.access(i) for i in (0, 7, 8, 1999)] == ids[[0, 7, 8, 1999]].tolist()
    for token in (int(ids[5]), 299, 400, 5000):
        places = np.flatnonzero(ids == token)
        assert matrix.rank(token, 1500) == (places < 1500).sum()
        assert [matrix.select(token, k) for k in range(len(places) + 1)] == [*places.tolist(), -1]


def test_token_files_hold_the_tokenizers_ids(spark, odd_docs, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    tokens.write_tokens(odd_docs, path, 1, str(tmp_path / "t"))
    want, start, every = {}, 0, []
    for i, text in enumerate(ODD_TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        want[i] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
        every += ids
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in tokens.read_documents(spark, str(tmp_path / "t")).collect()}
    assert got == want
    found = tokens.find_token(spark, str(tmp_path / "t"), every[5]).collect()
    assert sorted(r.position for r in found) == [i for i, t in enumerate(every) if t == every[5]]


def test_byte_bpe_equals_the_library_and_decodes(odd_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.read_ranks(path), special_tokens={})
    for row in bpe.encode_documents(odd_docs, path, keep_ids=True).collect():
        text = ODD_TEXTS[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert row.ids_sha256 == hashlib.sha256(row.ids).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_byte_bpe_merges_touch_only_their_neighbours():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.read_ranks(path), special_tokens={})
    # Made-up words of 900 and 8,000 letters. Going through all letters for every merge takes over 15 s of CPU time.
    draw = random.Random(5)
    texts = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=k)) for k in (900, 8_000)]
    coder = bpe.RecursiveBpe(path)
    coder.open()
    before = time.process_time()
    found = [coder.encode([text])[0].tolist() for text in texts]
    spent = time.process_time() - before
    coder.close()
    assert found == [library.encode_ordinary(text) for text in texts]
    assert spent < 12


def test_byte_bpe_keeps_large_and_missing_ids(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = spark.createDataFrame([((1 << 60) + 1, "a"), (None, "b"), (2, None)], "doc_id long, text string").coalesce(1)
    assert [r.doc_id for r in bpe.encode_documents(docs, path).collect()] == [(1 << 60) + 1, None, 2]


def test_held_out_quality_and_toxicity(spark, sf001):
    labels = {r.doc_id: r for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    rows = [r for r in jobs.quality_scores(spark, sf001).collect() if r.held_out and r.doc_id in labels]
    assert np.mean([r.predicted == labels[r.doc_id].quality for r in rows]) > 0.95
    rows = [r for r in jobs.toxicity_scores(spark, sf001).collect() if r.doc_id in labels]
    assert np.mean([r.is_toxic == bool(labels[r.doc_id].toxic) for r in rows]) > 0.95


def test_near_duplicates_equal_all_pairs(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    rows = {r.doc_id: set(shingles(word_hashes(r.text or "")).tolist()) for r in docs.collect()}
    group = {i: i for i in rows}
    for a in sorted(rows):
        for b in sorted(rows):
            if a < b and rows[a] and len(rows[a] & rows[b]) >= 0.8 * len(rows[a] | rows[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    got = {r.doc_id: r.class_id for r in neardup.near_duplicate_classes(docs).collect()}
    assert got == group


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(5)
    elements, owners = rng.integers(0, 1 << 62, 500).astype(np.uint64), np.zeros(500, int)
    a = rng.uniform(0.2, 6, 500)
    b = a * rng.uniform(0.5, 1, 500)
    same = neardup.dart_signatures(elements, a, owners, 1000) == neardup.dart_signatures(elements, b, owners, 1000)
    assert abs(same.mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.06


def test_vector_links_and_top_products_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(caps, "TILE_ROWS", 16)
    rng = np.random.default_rng(9)
    base = rng.normal(size=(30, 16))
    x = np.concatenate((base, base[:12] + 0.12 * rng.normal(size=(12, 16)), base[:1].repeat(40, 0) + 0.05 * rng.normal(size=(40, 16)), base[:3]))
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(x)]
    odd = [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, x[0].tolist(), None), (904, [None] * 16, 1)]
    df = spark.createDataFrame(rows + odd, "vec_id long, v array<double>, label int")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (np.arange(len(x))[:, None] % 2 == np.arange(len(x)) % 2) & ~np.eye(len(x), dtype=bool)
    got = {r.vec_id: r for r in caps.link_vectors(df, "vec_id", "v", "label").collect()}
    assert [got[i].n_links for i in range(len(x))] == near.sum(1).tolist()
    reach = np.linalg.matrix_power((near | np.eye(len(x), dtype=bool)).astype(float), 16) > 0
    assert [got[i].component_id for i in range(len(x))] == reach.argmax(1).tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(900, 905))
    whole = np.floor(x * 8)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(whole)] + [(900, None)], "id long, vector array<double>")
    found = {(r.query_id, r.rank): (r.id, r.score) for r in pivots.top_products(vectors, F.col("id") % 10 == 0, 5).collect()}
    for q in range(0, len(x), 10):
        others = sorted((-int(whole[q] @ whole[i]), i) for i in range(len(x)) if i != q)[:5]
        assert [found[q, k + 1] for k in range(5)] == [(i, -s) for s, i in others]


def test_best_in_block_answers_all_queries_and_leaves_out_far_vectors():
    # Made-up vectors: two distant clusters with many equal scores, an id that comes twice, and a query asked twice.
    rng = np.random.default_rng(4)
    x = rng.integers(-3, 4, (700, 6)).astype(float)
    x[:300, 0] += 900
    x[300:, 1] += 900
    ids = np.append(np.arange(699), 5)
    asked = np.array([5, 5, 40, 650])
    table = pivots._distances(x, x[[0, 400]])
    places, found, scores = pivots.best_in_block(x[asked], ids[asked], table[asked], x, ids, table, 4)
    expected = [(place, i, x[q] @ x[row]) for place, q in enumerate(asked)
                for _, i, row in sorted((-(x[q] @ v), i, row) for row, (i, v) in enumerate(zip(ids, x)) if i != ids[q])[:4]]
    assert list(zip(places, found, scores)) == expected
    highest = pivots.highest_products(x[asked], table[asked], x, table)
    products = x[asked] @ x.T
    assert all((products[:, run * pivots.STEP_ROWS:(run + 1) * pivots.STEP_ROWS] <= highest[:, [run]]).all() for run in range(3))
    # The last run holds only the second cluster, which the pivots rule out for the first three queries.
    assert (highest[:3, 2] < [scores[places == place].min() for place in range(3)]).all()


def test_top_products_derive_each_vector_once(spark):
    derived = spark.sparkContext.accumulator(0)

    def vector(i):
        derived.add(1)
        return [i, 1]

    derive = F.udf(vector, "array<long>").asNondeterministic()
    found = pivots.top_products(spark.range(50).select("id", derive("id").alias("vector")), F.col("id") % 10 == 0, 1)
    assert {(r.query_id, r.id) for r in found.collect()} == {(q, 49 if q else 1) for q in range(0, 50, 10)}
    assert derived.value == 50


def test_top_products_move_each_block_of_vectors_once(spark, monkeypatch):
    monkeypatch.setattr(pivots, "BLOCK_ROWS", 16)
    monkeypatch.setattr(pivots, "QUERY_ROWS", 4)
    x = np.random.default_rng(2).integers(-9, 10, (120, 5))
    found = pivots.top_products(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id long, vector array<long>"),
                                F.col("id") % 3 == 0, 2)
    got = {(r.query_id, r.rank): (r.id, r.score) for r in found.collect()}
    for q in range(0, 120, 3):
        best = sorted((-int(x[q] @ x[i]), i) for i in range(120) if i != q)[:2]
        assert [got[q, rank + 1] for rank in range(2)] == [(i, -s) for s, i in best]
    # Only the join of queries and vectors deals out blocks; a second shuffle would move both for every meeting.
    plan = found._jdf.queryExecution()
    assert "Repartition" not in plan.optimizedPlan().toString()
    assert "Broadcast" not in plan.executedPlan().toString()


def test_main_text_of_odd_pages(spark):
    # Made-up pages of one host: menus vary, one page is broken off, one is null.
    page = ("<html><head><title>t</title></head><body><div class='menu'>m{0}</div><div id='c'><h1>H{0}</h1><p>a &amp; b{0}"
            "<b>c</b>d<p>e<script>x<y</script></div><form>f</form><div class='comments'>no</div></body></html>")
    rows = [(i, "http://h.example/x", page.format(i)) for i in range(4)]
    rows += [(4, "http://h.example/y", page.format(4)[:150]), (5, None, None), (6, "http://h.example/z", "")]
    got = {r.page_id: r for r in webtext.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[i].text for i in range(4)] == [f"H{i} a & b{i}cd e" for i in range(4)]
    assert got[4].text.startswith("H4 a") and got[5].text == got[6].text == "" and got[5].n_chars == 0


def _texts(spark, pages, url="http://h.example/{}"):
    df = spark.createDataFrame([(i, url.format(i), p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    return [r.text for r in webtext.extract_main_text(df).orderBy("page_id").collect()]


def test_names_do_not_remove_a_wrapper_of_the_text(spark):
    # Made-up pages whose body, article or outer element is named after a part that stands beside the text.
    story = "long story {0} " * 9
    for page in ("<body class='has-sidebar'><div>{}</div><div class='sidebar'>x {}</div></body>",
                 "<body><article class='no-sidebar share'><p>{}</p></article><div class='related'>x {}</div></body>",
                 "<body><div class='page widget'><p>{}</p><div class='comments'>x {}</div></div></body>"):
        pages = [page.format(story.format(i), i) for i in range(3)]
        assert _texts(spark, pages) == [story.format(i).strip() for i in range(3)]


def test_headline_lead_and_all_articles_are_kept(spark):
    # Made-up pages: the longest element is not the whole text.
    story = "long story {0} " * 30
    for tag in ("body", "main"):
        page = f"<{tag}><h1>Head {{0}}</h1><p>Lead {{0}}</p><div>{story}</div><p>End {{0}}</p></{tag}>"
        assert _texts(spark, [page.format(i) for i in range(3)]) == [
            f"Head {i} Lead {i} {story.format(i).strip()} End {i}" for i in range(3)]
    page = "<body><h1>Head {0}</h1><article>one {0}</article><article>" + story + "</article><div>x{0}</div></body>"
    assert _texts(spark, [page.format(i) for i in range(3)]) == [
        f"Head {i} one {i} {story.format(i).strip()}" for i in range(3)]


def test_template_is_counted_over_all_pages_of_a_layout(spark):
    # Made-up pages: a constant notice inside the article, on a small host and beside pages without it.
    page = "<body><article><h1>Head {0}</h1><p>story {0} goes on</p><p>All rights reserved by the publisher</p></article></body>"
    other = ["<body></body>", "<body><div>Contact</div></body>", "<body><div><p>All rights reserved by the publisher</p></div></body>"]
    for n in (3, 40):
        got = _texts(spark, [page.format(i) for i in range(n)] + other)
        assert got == [f"Head {i} story {i} goes on" for i in range(n)] + ["", "Contact", "All rights reserved by the publisher"]
    copies = _texts(spark, [page.format(1) + f"<!-- {i} -->" for i in range(5)])
    assert copies == ["Head 1 story 1 goes on All rights reserved by the publisher"] * 5


def test_text_equal_to_a_template_elsewhere_is_kept(spark):
    # Made-up pages: the notice below every article is quoted in one of them.
    story = "story {0} goes on and on " * 5
    page = "<body><div>" + story + "{1}</div><p>All rights reserved by the publisher</p></body>"
    quote = "<p>All rights reserved by the publisher</p>"
    pages = [page.format(i, quote if i == 3 else "") for i in range(8)]
    assert _texts(spark, pages) == [story.format(i).strip() + " All rights reserved by the publisher" * (i == 3)
                                    for i in range(8)]


def test_mix_meets_weights_and_repetition(spark):
    docs = spark.range(6000).selectExpr("id AS doc_id", "IF(id % 6 < 4, 'big', IF(id % 6 = 4, 'small', null)) AS source", "10 AS n")
    mixed = mixing.mix_sources(docs, F.col("n"), max_repeats=1.5)
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(sum(counts.values()) - 6000) < 30 and abs(counts["small"] - 1500) < 15 and abs(counts[None] - 1500) < 15
    per_doc = mixed.groupBy("source", "doc_id").count().groupBy("source").agg(F.max("count")).collect()
    assert {r[0]: r[1] for r in per_doc} == {"big": 1, "small": 2, None: 2}


def test_quality_weights_have_the_least_clamped_risk():
    rng = np.random.default_rng(5)
    x = rng.normal(size=(60, quality.N_FEATURES))
    x[:, 0] = 1
    unlabelled, good, prior = x.T @ x / 60, x[:20].T @ x[:20] / 20, 0.6

    def risk(w):
        of_good, bad_good, bad_all = ((w @ m @ w + sign * 2 * w @ m[0] + 1) / 4
                                      for m, sign in ((good, -1), (good, 1), (unlabelled, 1)))
        return prior * of_good + max(0, bad_all - prior * bad_good)

    best = quality.minimise_risk(unlabelled, good, prior)
    plain = np.linalg.solve(unlabelled + 1e-5 * np.eye(len(best)), 2 * prior * good[0] - unlabelled[0])
    assert risk(best) < risk(plain) - 1e-3
    assert all(risk(best) <= risk(best + 0.05 * rng.normal(size=len(best))) for _ in range(200))


def test_mix_stage_is_in_shuffled_order(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "'a b c' AS text", "IF(id % 6 = 0, 'small', 'big') AS source")
    mixed = mixing.mix_sources(docs, F.lit(3), max_repeats=1.25).orderBy("epoch", "block").collect()
    place = {(r.doc_id, r.epoch): (r.epoch, r.block) for r in mixed}
    seen: dict[int, int] = {}
    got = []
    for row in corpus_pipeline.mix(spark, docs, "").collect():
        epoch = seen[row.doc_id] = seen.get(row.doc_id, -1) + 1
        got.append(place[row.doc_id, epoch])
    assert len(got) == len(mixed) and got == sorted(got) and len(set(got)) > 100


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i + 1, i) for i in range(10, 40)] + [(99, 77), (5, 5)], "a long, b long")
    got = {r.node: r.component for r in connected_components(spark, edges).collect()}
    assert got == {i: 10 for i in range(10, 41)} | {77: 77, 99: 77}


def test_odd_and_empty_tables_have_defined_results(spark, odd_docs, no_docs, tmp_path):
    path = os.environ["TOKENIZER_DIR"]
    labels = spark.createDataFrame([(3, 1, 0), (4, 0, 1), (5, None, None)], "doc_id long, quality int, toxic int")
    for docs, n in ((odd_docs, len(ODD_TEXTS)), (no_docs, 0)):
        assert quality.score_documents(docs, labels, F.lit(True)).count() == n
        assert toxicity.score_toxicity(docs, labels).count() == n
        assert neardup.near_duplicate_classes(docs).count() == n
        assert sharding.shard_by_bytes(docs.withColumn("size", F.length("text")), 3, "size", "text", "doc_id").count() == n
        assert bpe.encode_documents(docs, os.path.join(path, "byte_bpe_50k.tiktoken")).count() == n
        assert mixing.mix_sources(docs, F.length("text"), max_repeats=2).count() == n
        assert tokens.encode_and_read_back(docs, os.path.join(path, "word_bpe_49k.json"), 1).count() == n
    classes = {r.doc_id: r.class_id for r in neardup.near_duplicate_classes(odd_docs).collect()}
    assert classes[10] == 9 and classes[0] == 0 and classes[1] == 1


def test_word_hashes_do_not_depend_on_place_or_case():
    a = word_hashes("The cat, the CAT " * 3 + "x" * 3_000_000 + " the")
    assert len(set(a[:12].tolist())) == 2 and a[-1] == a[0]
    assert set(stem_codes("Idiotic idiots", 5).tolist()) == set(stem_codes("idiot", 5).tolist())
