"""Compare the sources of a corpus by their words: which sources of a language differ, and by what.

The index is built in one pass over the text. A task counts words in memory, one block of texts at a time; a
full block leaves as a run in term order. Shuffled by term, the runs are merged into the postings of
each term: the sources it occurs in, and how often. A second pass streams the postings. Most terms
are missing from most sources, so two sources start from the divergence that they would have
without any word in common use, and each posting only corrects the pairs of its own source.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import small_table, written
from tidemark.llm.words import split_words, word_table

# A word is a run of letters and of all that is not ASCII; A to Z count as small letters.
LETTERS = word_table("abcdefghijklmnopqrstuvwxyz")
SCALE = 1_000_000_000
# A block leaves when it has words for this many postings or has read this much text.
BLOCK_POSTINGS = 3_000_000
BLOCK_BYTES = 16 << 20
CELLS = 2_000_000
RUN_SCHEMA = "lang string, term string, source string, count long, docs long"
POSTINGS_SCHEMA = "lang string, term string, sources array<string>, counts array<long>"
PARTS_SCHEMA = "lang string, source string, part string, item string, value long"


def _run(terms: pa.Array, groups: list[tuple[str, str]], term: np.ndarray, group: np.ndarray,
         counts: np.ndarray, docs: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Postings as rows, a part at a time; ``term`` and ``group`` are places in the lists before them."""
    langs, sources = (pa.array(names, pa.string()) for names in zip(*groups))
    for at in range(0, len(term), 50_000):
        here = slice(at, at + 50_000)
        yield pa.RecordBatch.from_arrays(
            [langs.take(pa.array(group[here])), terms.take(pa.array(term[here])).cast(pa.string()),
             sources.take(pa.array(group[here])), pa.array(counts[here], pa.int64()), pa.array(docs[here], pa.int64())],
            ["lang", "term", "source", "count", "docs"])


def _block_run(texts: list[bytes], owners: list[tuple[str, str]]) -> Iterator[pa.RecordBatch]:
    """The run of a block: how often each of its terms occurs in a source, and in how many documents."""
    words = pc.ascii_split_whitespace(pa.array(texts, pa.large_binary()).cast(pa.large_string()))
    doc = np.repeat(np.arange(len(texts)), words.value_lengths().to_numpy())
    coded = words.flatten().dictionary_encode()
    terms, code = coded.dictionary, coded.indices.to_numpy()
    order = pc.array_sort_indices(terms).to_numpy()
    place = np.empty(len(terms), np.int64)
    place[order] = np.arange(len(terms))
    terms = terms.take(pa.array(order))
    # Splitting leaves an empty word before a leading and after a trailing space.
    named = np.flatnonzero(code != pc.index(coded.dictionary, "").as_py())
    doc, code = doc[named], place[code[named]]
    groups = sorted(set(owners))
    number = {group: i for i, group in enumerate(groups)}
    group = np.array([number[owner] for owner in owners])
    postings, counts = np.unique(code * len(groups) + group[doc], return_counts=True)
    code, doc = np.divmod(np.unique(code * len(texts) + doc), len(texts))
    docs = np.unique(code * len(groups) + group[doc], return_counts=True)[1]
    yield from _run(terms, groups, *np.divmod(postings, len(groups)), counts, docs)


def _long_run(text: bytes, owner: tuple[str, str]) -> Iterator[pa.RecordBatch]:
    """The run of one text that is too long to hold all its words at once."""
    counts: Counter = Counter()
    for piece in split_words(text, LETTERS):
        counts.update(piece)
    terms = sorted(counts)
    yield from _run(pa.array(terms, pa.large_binary()).cast(pa.large_string()), [owner], np.arange(len(terms)),
                    np.zeros(len(terms), np.int64), np.array([counts[t] for t in terms]), np.ones(len(terms), np.int64))


def _spill_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts: list[bytes] = []
    owners: list[tuple[str, str]] = []
    postings = read = 0
    for batch in batches:
        names = zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist())
        for owner, text in zip(names, batch.column("text").cast(pa.binary())):
            text = text.as_py()
            if len(text) > BLOCK_BYTES:
                yield from _long_run(text, owner)
                continue
            texts.append(text.translate(LETTERS))
            owners.append(owner)
            postings += texts[-1].count(b" ") + 1
            read += len(text)
            if postings >= BLOCK_POSTINGS or read >= BLOCK_BYTES:
                yield from _block_run(texts, owners)
                texts, owners, postings, read = [], [], 0, 0
    if texts:
        yield from _block_run(texts, owners)


def _starts(rows: pa.Table, keys: list[str]) -> np.ndarray:
    """Where the groups of sorted rows begin."""
    changed = np.zeros(rows.num_rows, bool)
    changed[:1] = True
    for key in keys:
        column = rows[key].combine_chunks()
        changed[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
    return np.flatnonzero(changed)


def _summed(rows: pa.Table) -> pa.Table:
    """One row for each source of a term."""
    starts = _starts(rows, ["lang", "term", "source"])
    sums = {c: np.add.reduceat(rows[c].to_numpy(), starts) for c in ("count", "docs")}
    return pa.table({**{c: rows[c].take(starts) for c in ("lang", "term", "source")}, **sums})


def _merge_runs(batches: Iterator[pa.RecordBatch], least_docs: int) -> Iterator[pa.RecordBatch]:
    """Postings of the terms of a sorted partition; only the last term's sums wait for the next batch."""

    def postings(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        if rows.num_rows:
            starts = _starts(rows, ["lang", "term"])
            docs = np.add.reduceat(rows["docs"].to_numpy(), starts)
            offsets = pa.array([*starts, rows.num_rows], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*[rows[c].combine_chunks().take(starts) for c in ("lang", "term")],
                 *[pa.ListArray.from_arrays(offsets, rows[c].combine_chunks()) for c in ("source", "count")]],
                ["lang", "term", "sources", "counts"]).filter(pa.array(docs >= least_docs))

    rest = None
    for batch in batches:
        if batch.num_rows:
            rows = pa.Table.from_batches([batch])
            rows = _summed(rows if rest is None else pa.concat_tables([rest, rows]))
            last = int(_starts(rows, ["lang", "term"])[-1])
            yield from postings(rows.slice(0, last))
            rest = rows.slice(last)
    if rest is not None:
        yield from postings(rest)


def share(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(10^9 * count / total), by long division, since the product may not fit 64 bits."""
    rest, digits = count, 0
    for _ in range(3):
        rest = rest * 1000
        digits = digits * 1000 + rest // total
        rest = rest % total
    return digits + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """floor((p - q)^2 / q), below 2^63 for shares of ``share``."""
    return (p - q) ** 2 // q


class Language:
    """The sources of a language with their totals over its ``terms`` kept terms."""

    def __init__(self, sources: dict[str, int], terms: int):
        self.names, self.terms = sorted(sources), terms
        self.place = {name: i for i, name in enumerate(self.names)}
        self.totals = np.array([sources[name] for name in self.names], np.int64) + terms
        self.total = sum(sources.values()) + terms
        self.absent = share(np.ones_like(self.totals), self.totals) if terms else np.ones_like(self.totals)
        self.base = divergence(self.absent[:, None], self.absent[None, :])

    def corrections(self, row: np.ndarray, source: np.ndarray, count: np.ndarray, height: int) -> tuple:
        """What postings (term's row, source, count) change in the sum over terms of every pair of
        sources, and each posting's share and that of its term in the whole language."""
        shares = np.broadcast_to(self.absent, (height, len(self.names))).copy()
        present = np.zeros(shares.shape, bool)
        own = shares[row, source] = share(count + 1, self.totals[source])
        present[row, source] = True
        change = np.zeros_like(self.base)
        np.add.at(change, source, divergence(own[:, None], shares[row]) - self.base[source])
        # Pairs whose first source lacks the term while the second has it.
        seen_from = divergence(self.absent[None, :], own[:, None]) - self.base.T[source]
        np.add.at(change.T, source, np.where(present[row], 0, seen_from))
        whole = np.ones(height, np.int64)
        np.add.at(whole, row, count)
        return change, own, share(whole, np.int64(self.total))[row]


def _compare(batches: Iterator[pa.RecordBatch], languages: dict[str, Language]) -> Iterator[pa.RecordBatch]:
    """Corrections of the pairs, summed over the task, and the terms that a source uses more than its language."""
    changes = {}
    for batch in batches:
        langs = np.asarray(batch.column("lang").to_pylist(), object)
        for lang in dict.fromkeys(langs.tolist()):
            known = languages[lang]
            rows = batch.filter(pa.array(langs == lang))
            height = max(1, CELLS // len(known.names) ** 2)
            for at in range(0, rows.num_rows, height):
                part = rows.slice(at, height)
                sizes = part.column("sources").value_lengths().to_numpy(zero_copy_only=False)
                row = np.repeat(np.arange(len(sizes)), sizes)
                source = np.array([known.place[s] for s in part.column("sources").flatten().to_pylist()])
                count = part.column("counts").flatten().to_numpy()
                change, own, whole = known.corrections(row, source, count, len(sizes))
                changes[lang] = changes.get(lang, 0) + change
                more = np.flatnonzero(own > whole)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(more), pa.string()), pa.array([known.names[s] for s in source[more]], pa.string()),
                     pa.array(["term"] * len(more), pa.string()), part.column("term").take(pa.array(row[more])),
                     pa.array(divergence(own[more], whole[more]), pa.int64())], ["lang", "source", "part", "item", "value"])
    for lang, change in changes.items():
        names = languages[lang].names
        for i, name in enumerate(names):
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(names)), pa.array([name] * len(names)), pa.array(["pair"] * len(names)),
                 pa.array(names), pa.array(change[i])], ["lang", "source", "part", "item", "value"])


def audit_sources(docs: DataFrame, least_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """How far the sources of each language are apart, and the words that mark a source.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (by value within source and
    part). Part ``pair`` has every other source of the language, part ``term`` the source's most telling terms.
    The value is the chi-squared distance of smoothed term shares in billionths, rounded down for each term.
    Only terms in ``least_docs`` documents of the language count. Null text, language and source count as
    empty ones; a source without terms is compared by its smoothed shares. An empty table has no rows.
    The number of sources is assumed small, since the result has a row for each pair of them.
    """
    spark = docs.sparkSession
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    order = ["lang", "term", "source"]
    runs = docs.mapInArrow(_spill_runs, RUN_SCHEMA).repartition("lang", "term").sortWithinPartitions(*order)
    index = written(spark, runs.mapInArrow(lambda b: _merge_runs(b, least_docs), POSTINGS_SCHEMA), "postings")
    # One row for each source of a language.
    used = {(r.lang, r.source): r.n for r in index.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("p"))
            .groupBy("lang", F.col("p.sources").alias("source")).agg(F.sum("p.counts").alias("n")).collect()}
    terms = {r["lang"]: r["count"] for r in index.groupBy("lang").count().collect()}
    sources: dict[str, dict[str, int]] = {}
    for lang, source in docs.select("lang", "source").distinct().collect():
        sources.setdefault(lang, {})[source] = used.get((lang, source), 0)
    languages = {lang: Language(named, terms.get(lang, 0)) for lang, named in sources.items()}
    start = [{"lang": lang, "source": a, "part": "pair", "item": b, "value": int(known.base[i, j]) * known.terms}
             for lang, known in languages.items() for i, a in enumerate(known.names) for j, b in enumerate(known.names)]
    parts = written(spark, index.mapInArrow(lambda b: _compare(b, languages), PARTS_SCHEMA), "divergences")
    keys = ["lang", "source", "part", "item"]
    pairs = (parts.filter("part = 'pair'").unionByName(small_table(spark, start, PARTS_SCHEMA))
             .filter("source <> item").groupBy(*keys).agg(F.sum("value").alias("value")))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(
        parts.filter("part = 'term'").withColumn("rank", rank).filter(F.col("rank") <= top_terms))
