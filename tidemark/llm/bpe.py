"""Byte-level BPE as recursive queries over token positions.

A text is cut by the split pattern; each distinct match is a word. Inside a task, DuckDB holds the
merge table and the words as rows (word, position, token). These become one row for each word, with
its tokens and the ranks of their pairs in order. A recursive query contracts the leftmost pair of
least rank in every word and joins only its two new pairs with the merge table, until no word has a
pair left. Decoding is an ordered aggregation of the tokens' bytes. Spark partitions the
documents; a task keeps the words it has seen, which only saves time.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tokens import PieceCache

# Contractions, letters, digits, other marks (each with one leading space), then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters encoded at once: what a task holds beside the words it has seen.
BATCH_CHARS = 1 << 20
WORDS_PER_QUERY = 50_000
CACHED_WORDS = 500_000  # about 50 MB, which a worker keeps between tasks

# Words longer than this are contracted without keeping what they were after each merge.
LONG_WORD = 1_000

# ``ranks[i]`` is the merge of ``tokens[i]`` and the token after it; a NULL closes the tokens at both ends.
CONTRACT = """
WITH RECURSIVE state(word, tokens, ranks) {latest} AS (
    SELECT word, [NULL::BIGINT] || list(token ORDER BY pos) || [NULL::BIGINT], [NULL::BIGINT] || list(merged ORDER BY pos)
    FROM (
        SELECT l.word, l.pos, l.token, m.merged
        FROM (SELECT *, lead(token) OVER (PARTITION BY word ORDER BY pos) AS following FROM letters) l
        LEFT JOIN merges m ON m.pair = (l.token << 32) + l.following
    )
    GROUP BY word
  UNION ALL
    SELECT s.word, s.tokens[1:spot - 1] || [s.least] || s.tokens[spot + 2:len(s.tokens)],
           s.ranks[1:spot - 2] || [b.merged, a.merged] || s.ranks[spot + 2:len(s.ranks)]
    FROM (
        SELECT *, list_position(ranks, least) AS spot
        FROM (SELECT *, list_min(ranks) AS least FROM state)
        WHERE least IS NOT NULL
    ) s
    LEFT JOIN merges b ON b.pair = (s.tokens[spot - 1] << 32) + s.least
    LEFT JOIN merges a ON a.pair = (s.least << 32) + s.tokens[spot + 2]
)
SELECT tokens[2:len(tokens) - 1] AS tokens FROM state
WHERE list_min(ranks) IS NULL
ORDER BY word
"""

DECODE = """
SELECT string_agg(v.hex, '' ORDER BY i.pos) AS hex
FROM ids i JOIN vocabulary v ON v.token = i.token
GROUP BY i.doc ORDER BY i.doc
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file: base64 bytes and a number on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class RecursiveBpe:
    """Encoder and decoder for one rank file."""

    def __init__(self, path: str):
        self.ranks = read_ranks(path)
        self.letters = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        self.split = regex.compile(SPLIT_PATTERN)
        self.cache = PieceCache(self._learn, CACHED_WORDS)
        merges = [(self.ranks[t[:i]] << 32 | self.ranks[t[i:]], rank) for t, rank in self.ranks.items()
                  for i in range(1, len(t)) if t[:i] in self.ranks and t[i:] in self.ranks]
        self.merges = pa.table({"pair": pa.array([m[0] for m in merges], pa.int64()),
                                "merged": pa.array([m[1] for m in merges], pa.int64())})
        self.vocabulary = pa.table({"token": pa.array(self.ranks.values(), pa.int64()), "hex": [t.hex() for t in self.ranks]})
        self.con = None

    def open(self) -> None:
        """Start the database that a task works with."""
        self.con = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
        for name, given in (("merges", self.merges), ("vocabulary", self.vocabulary)):
            self.con.register("given", given)
            self.con.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
            self.con.unregister("given")

    def close(self) -> None:
        """Give the database's memory back; the words seen so far stay known."""
        self.con.close()
        pa.default_memory_pool().release_unused()

    def _learn(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of ``words`` in a row, and the number of ids of each."""
        found: list[np.ndarray] = []
        sizes: list[np.ndarray] = []
        for start in range(0, len(words), WORDS_PER_QUERY):
            coded = [w.encode("utf-8", "replace") for w in words[start:start + WORDS_PER_QUERY]]
            lengths = np.array([len(w) for w in coded])
            first = np.cumsum(lengths) - lengths
            letters = pa.table({"word": np.repeat(np.arange(len(coded)), lengths),
                                "pos": np.arange(lengths.sum()) - np.repeat(first, lengths),
                                "token": self.letters[np.frombuffer(b"".join(coded), np.uint8)]})
            assert letters.num_rows
            latest = "USING KEY (word)" if lengths.max() > LONG_WORD else ""
            tokens = self.con.sql(CONTRACT.format(latest=latest)).to_arrow_table()["tokens"].combine_chunks()
            found.append(tokens.flatten().to_numpy().astype(np.uint32))
            sizes.append(tokens.value_lengths().to_numpy())
        return np.concatenate(found), np.concatenate(sizes)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in order, and the number of ids of each text."""
        pieces = [self.split.findall(text) for text in texts]
        flat, after = self.cache.ids_of(pa.array([p for some in pieces for p in some], pa.large_string()))
        return flat, np.diff(after[np.cumsum([0, *map(len, pieces)])])

    def decode(self, flat: np.ndarray, sizes: np.ndarray) -> list[bytes]:
        """The bytes of each text from its ids."""
        first = np.cumsum(sizes) - sizes
        ids = pa.table({"doc": np.repeat(np.arange(len(sizes)), sizes), "token": flat.astype(np.int64),
                        "pos": np.arange(len(flat)) - np.repeat(first, sizes)})
        assert ids.num_rows == len(flat)
        found = iter(self.con.execute(DECODE).fetchnumpy()["hex"] if len(flat) else ())
        return [bytes.fromhex(next(found)) if n else b"" for n in sizes]


_CODERS: dict[str, RecursiveBpe] = {}


def _coder(path: str) -> RecursiveBpe:
    if path not in _CODERS:
        _CODERS[path] = RecursiveBpe(path)
    return _CODERS[path]


def encode_documents(docs: DataFrame, ranks_path: str, keep_ids: bool = False) -> DataFrame:
    """Encode whole texts, decode the ids again and describe both.

    Returns doc_id, n_tokens, the SHA-256 of the ids (little-endian unsigned 32-bit) and of the
    decoded bytes, and with ``keep_ids`` also the ids as such bytes. A null text counts as empty.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(ranks_path)
        coder.open()
        try:
            for batch in batches:
                lengths = pc.fill_null(pc.utf8_length(batch.column("text")), 0).to_numpy()
                part = np.cumsum(lengths) // BATCH_CHARS
                starts = np.flatnonzero(np.diff(part, prepend=-1))
                for first, last in zip(starts, [*starts[1:], len(part)]):
                    rows = batch.slice(first, last - first)
                    flat, sizes = coder.encode([t or "" for t in rows.column("text").to_pylist()])
                    raw, ends = flat.astype("<u4").tobytes(), 4 * np.cumsum(sizes)
                    ids = [raw[end - 4 * n:end] for end, n in zip(ends, sizes)]
                    found = {"doc_id": rows.column("doc_id"), "n_tokens": pa.array(sizes, pa.int64()),
                             "ids_sha256": pa.array([hashlib.sha256(i).hexdigest() for i in ids]),
                             "decoded_sha256": pa.array([hashlib.sha256(t).hexdigest() for t in coder.decode(flat, sizes)])}
                    yield pa.RecordBatch.from_pydict(found | ({"ids": pa.array(ids, pa.binary())} if keep_ids else {}))
        finally:
            coder.close()

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(describe, schema + (", ids binary" if keep_ids else ""))
