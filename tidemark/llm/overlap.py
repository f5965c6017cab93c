"""Find and remove passages of a test set in training text.

The items of the test set are put into one suffix automaton, which knows every run of words of every
item. Documents stream through it: after each word it holds the longest run ending there that some
item has too. A run of ``window`` words is an overlap; an item with fewer words overlaps as a whole.
A large test set is dealt into several automata of bounded size, and every document passes them all.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import written
from tidemark.llm.words import split_words, word_table

# Bytes of a word: letters, digits, and all that is not ASCII. A to Z count as small letters.
WORD_BYTES = word_table("0123456789abcdefghijklmnopqrstuvwxyz")
PIECE_WORDS = 10_000
MARKS_SCHEMA = "row_id {}, text_key long, n_words long, spans array<struct<start: long, end: long>>, items array<string>"


class SuffixAutomaton:
    """All runs of words of a set of items, and which items have the runs that count as an overlap."""

    def __init__(self, items: Iterator[tuple[str, list[bytes]]], window: int):
        self.window, self.ids, self.shortest = window, {}, window
        edges, link, length = [{}], [-1], [0]
        ends: dict[int, list[str]] = {}
        long_items = []

        def copy(state: int, word: int, old: int) -> int:
            """Split the shorter runs off ``old``, the target of ``state`` by ``word``."""
            new = len(edges)
            edges.append(dict(edges[old]))
            link.append(link[old])
            length.append(length[state] + 1)
            link[old] = new
            while state >= 0 and edges[state].get(word) == old:
                edges[state][word] = new
                state = link[state]
            return new

        def extend(last: int, word: int) -> int:
            old = edges[last].get(word)
            if old is not None:
                return old if length[old] == length[last] + 1 else copy(last, word, old)
            new = len(edges)
            edges.append({})
            link.append(0)
            length.append(length[last] + 1)
            while last >= 0 and word not in edges[last]:
                edges[last][word] = new
                last = link[last]
            if last >= 0:
                old = edges[last][word]
                link[new] = old if length[old] == length[last] + 1 else copy(last, word, old)
            return new

        whole = []
        for item, words in items:
            numbers = [self.ids.setdefault(w, len(self.ids) + 1) for w in words]
            last = 0
            for number in numbers:
                last = extend(last, number)
            (whole if len(words) < window else long_items).append((item, numbers))
        self.link, self.length, self.width = link, length, len(self.ids) + 1
        self.edges = {state * self.width + word: to for state, out in enumerate(edges) for word, to in out.items()}
        # Each state's nearest short item among the runs that end its own runs, itself included.
        for item, numbers in whole:
            self.shortest = min(self.shortest, len(numbers))
            ends.setdefault(self._walk(numbers)[-1], []).append(item)
        self.ends = ends
        by_length = sorted(range(len(link)), key=length.__getitem__)
        self.short, self.run = [0] * len(link), [0] * len(link)
        for state in by_length[1:]:
            self.short[state] = state if state in ends else self.short[link[state]]
            # The state of the last ``window`` words of the state's runs.
            self.run[state] = state if length[link[state]] < window else self.run[link[state]]
        self.having: dict[int, list[str]] = {}
        for item, numbers in long_items:
            for run in {self.run[s] for s in self._walk(numbers)[window - 1:]}:
                self.having.setdefault(run, []).append(item)

    def _walk(self, numbers: list[int]) -> list[int]:
        states, state = [], 0
        for number in numbers:
            state = self.edges[state * self.width + number]
            states.append(state)
        return states

    def overlaps(self, pieces: Iterator[list[bytes]]) -> tuple[int, list[tuple[int, int]], set[str]]:
        """Number of words, merged spans of overlapping words (from, to before), and the items found."""
        edges, link, length, width, number = self.edges, self.link, self.length, self.width, self.ids.get
        state = matched = at = 0
        spans: list[tuple[int, int]] = []
        found = set()
        for piece in pieces:
            for at, word in enumerate(map(number, piece), at + 1):
                if word is None:
                    state = matched = 0
                    continue
                after = edges.get(state * width + word)
                while after is None and state:
                    state = link[state]
                    matched = length[state]
                    after = edges.get(state * width + word)
                if after is None:
                    continue
                state, matched = after, matched + 1
                if matched >= self.shortest:
                    covered = 0
                    if matched >= self.window:
                        found.add(self.run[state])
                        covered = self.window
                    short = self.short[state]
                    if short == state and matched < length[state]:
                        short = self.short[link[state]]
                    if short:
                        found.add(-short)
                        covered = covered or length[short]
                    if covered:
                        start = at - covered
                        while spans and spans[-1][1] >= start:
                            start = min(start, spans.pop()[0])
                        spans.append((start, at))
        return at, spans, self._items(found)

    def _items(self, found: set[int]) -> set[str]:
        items = set()
        for state in found:
            if state > 0:
                items.update(self.having[state])
            while state < 0:
                items.update(self.ends[-state])
                state = -self.short[self.link[-state]]
        return items


def _pieces(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Items as normalised words. A long one is cut into pieces that share ``window`` - 1 words."""
    for batch in batches:
        for item, text in zip(batch.column("item").to_pylist(), batch.column("text").cast(pa.binary())):
            words = [w for piece in split_words(text.as_py(), WORD_BYTES) for w in piece]
            step = PIECE_WORDS - window + 1
            cuts = range(0, max(1, len(words) - window + 1), step) if words else []
            rows = [b" ".join(words[at:at + PIECE_WORDS]).decode() for at in cuts]
            yield pa.RecordBatch.from_arrays(
                [pa.array([item] * len(rows), pa.string()), pa.array(rows, pa.string()),
                 pa.array([min(PIECE_WORDS, len(words) - at) for at in cuts], pa.int64())], ["item", "words", "n"])


def _mark(batches: Iterator[pa.RecordBatch], automaton) -> Iterator[pa.RecordBatch]:
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        marks = [automaton.value.overlaps(split_words(text.as_py(), WORD_BYTES))
                 for text in batch.column("text").cast(pa.binary())]
        yield pa.RecordBatch.from_arrays(
            [batch.column("row_id"), batch.column("text_key"), pa.array([n for n, _, _ in marks], pa.int64()),
             pa.array([[{"start": a, "end": b} for a, b in spans] for _, spans, _ in marks], spans_type),
             pa.array([sorted(items) for _, _, items in marks], pa.list_(pa.string()))],
            ["row_id", "text_key", "n_words", "spans", "items"])


def find_overlaps(docs: DataFrame, items: DataFrame, window: int = 10, row_id: str = "doc_id", text: str = "text",
                  item_id: str = "item_id", item_text: str = "text", block_words: int = 250_000) -> DataFrame:
    """Overlaps of every document with the items: ``row_id``, ``text_key`` (a hash of the text), ``n_words``,
    ``n_hit`` (words within an overlap), ``spans`` (word places in order, the end not included) and ``items``.

    Null texts have no words, and items without words overlap with nothing. Rows with the same id are
    compared each by its own text, and equal rows return as often as they occur. Without items nothing
    overlaps. An automaton is built from about ``block_words`` words, which bounds what a task holds.
    """
    spark = docs.sparkSession
    named = items.select(F.col(item_id).cast("string").alias("item"), F.coalesce(item_text, F.lit("")).alias("text"))
    pieces = written(spark, named.mapInArrow(lambda b: _pieces(b, window), "item string, words string, n long"), "items")
    blocks = max(1, -(-(pieces.agg(F.sum("n")).first()[0] or 0) // block_words))
    block = F.pmod(F.xxhash64("item", "words"), F.lit(blocks))
    rows = docs.select(F.col(row_id).alias("row_id"), F.xxhash64(text).alias("text_key"), F.coalesce(text, F.lit("")).alias("text"))
    schema = MARKS_SCHEMA.format(rows.schema["row_id"].dataType.simpleString())
    marks = None
    for n in range(blocks):
        held = ((r["item"], r["words"].encode().split(b" ")) for r in pieces.filter(block == n).toLocalIterator())
        automaton = spark.sparkContext.broadcast(SuffixAutomaton(held, window))
        found = rows.mapInArrow(lambda b, automaton=automaton: _mark(b, automaton), schema)
        marks = found if marks is None else marks.unionByName(found)
    merged = marks.groupBy("row_id", "text_key", "n_words").agg(
        (F.count(F.lit(1)) / blocks).cast("int").alias("copies"), F.array_sort(F.flatten(F.collect_set("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    none = F.struct(F.lit(0).cast("long").alias("reach"), F.lit(0).cast("long").alias("n"))
    hit = F.aggregate("spans", none, lambda done, span: F.struct(
        F.greatest(done["reach"], span["end"]).alias("reach"),
        (done["n"] + F.greatest(F.lit(0), span["end"] - F.greatest(done["reach"], span["start"]))).alias("n")))
    return (merged.withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies")))
            .select(F.col("row_id").alias(row_id), "text_key", "n_words", hit["n"].alias("n_hit"), "spans", "items"))


def _cut(text: bytes, spans: list[dict]) -> str:
    """The text without the words of its spans and what stands between those."""
    folded = text.translate(WORD_BYTES)
    kept, done, word, at = [], 0, -1, 0
    ends = iter(re.finditer(rb"[^ ]+", folded))
    for span in spans:
        while word < span["start"]:
            word, at = word + 1, next(ends)
        if at.start() >= done:
            kept.append(text[done:at.start()])
        while word < span["end"] - 1:
            word, at = word + 1, next(ends)
        done = max(done, at.end())
    return b"".join([*kept, text[done:]]).decode()


def _cut_spans(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = pa.RecordBatch.from_struct_array(batch.column("row"))
        texts = [_cut(t.as_py(), spans) for t, spans in
                 zip(rows.column(text).cast(pa.binary()), batch.column("spans").to_pylist())]
        yield rows.set_column(rows.schema.get_field_index(text), text, pa.array(texts, pa.string()))


def remove_overlaps(docs: DataFrame, overlaps: DataFrame, most_share: float = 0.2, row_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``docs`` without the spans that ``find_overlaps`` found, and without the documents in which more
    than ``most_share`` of the words are part of one. All other rows stay as they are."""
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    hit = overlaps.filter("n_hit > 0").select(F.struct(F.col(row_id).alias("id"), "text_key", "n_hit", "n_words").alias("hit"),
                                              "spans").distinct()
    found = F.col("row")[row_id].eqNullSafe(F.col("hit.id")) & (F.xxhash64(F.col("row")[text]) == F.col("hit.text_key"))
    part = rows.join(hit, found).filter(F.col("hit.n_hit") <= most_share * F.col("hit.n_words")).select("row", "spans")
    return rows.join(hit, found, "left_anti").select("row.*").unionByName(
        part.mapInArrow(partial(_cut_spans, text=text), docs.schema))
