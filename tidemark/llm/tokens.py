"""Token ids in a compressed, searchable file: a wavelet matrix per block of documents.

A block holds the ids of consecutive documents as bit planes, most significant bit first. Each
plane is the sequence of one bit after a stable split on the bit before, so with rank and select
on the planes one can read the token at a position, count a token before a position and find its
k-th occurrence, without decoding the rest. Blocks are rows of a Parquet table sorted by document
id, so Spark's own commit protocol covers lost executors and repeated tasks.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from tidemark.session import new_location

BLOCK_TOKENS = 1 << 18
BATCH_CHARS = 1 << 22
CACHED_PIECES = 1_000_000
BLOCK_SCHEMA = ("shard long, block int, start long, doc_ids array<long>, lengths array<long>, "
                "n_tokens long, bits int, zeros array<long>, planes binary")


class WaveletMatrix:
    """Bit planes of a sequence of ids, with access, rank, select and full decoding."""

    def __init__(self, n: int, zeros: list[int], planes: np.ndarray):
        self.n, self.zeros, self.planes = n, zeros, planes
        self._ones: np.ndarray | None = None

    @classmethod
    def build(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        row = np.asarray(ids, dtype=np.uint16 if bits <= 16 else np.uint32)
        planes, zeros = np.empty((bits, -(-len(row) // 8)), np.uint8), []
        for level in range(bits):
            one = (row >> (bits - 1 - level)) & 1 == 1
            planes[level] = np.packbits(one, bitorder="little")
            low = row[~one]
            zeros.append(len(low))
            row = np.concatenate((low, row[one]))
        return cls(len(row), zeros, planes)

    def _rank1(self, level: int, position: int) -> int:
        """Ones of a plane before ``position``."""
        if self._ones is None:
            counts = np.cumsum(np.bitwise_count(self.planes), axis=1, dtype=np.int64)
            self._ones = np.pad(counts, ((0, 0), (1, 0)))
        byte, bit = divmod(position, 8)
        ones = int(self._ones[level, byte])
        return ones + (int(self.planes[level, byte]) & ((1 << bit) - 1)).bit_count() if bit else ones

    def access(self, position: int) -> int:
        """The id at ``position``."""
        value = 0
        for level, zeros in enumerate(self.zeros):
            bit = int(self.planes[level, position >> 3]) >> (position & 7) & 1
            ones = self._rank1(level, position)
            position = zeros + ones if bit else position - ones
            value = value << 1 | bit
        return value

    def rank(self, token: int, position: int) -> int:
        """Occurrences of ``token`` before ``position``."""
        return self._narrow(token, position)[1]

    def _narrow(self, token: int, position: int) -> tuple[int, int]:
        start, end, bits = 0, position, len(self.zeros)
        if token >> bits:
            return 0, 0
        for level, zeros in enumerate(self.zeros):
            a, b = self._rank1(level, start), self._rank1(level, end)
            start, end = (zeros + a, zeros + b) if token >> (bits - 1 - level) & 1 else (start - a, end - b)
        return start, end - start

    def select(self, token: int, k: int) -> int:
        """Position of the ``k``-th occurrence (from 0) of ``token``; -1 if there are fewer."""
        start, count = self._narrow(token, self.n)
        if k >= count:
            return -1
        position, bits = start + k, len(self.zeros)
        for level in reversed(range(bits)):
            one = token >> (bits - 1 - level) & 1
            wanted = position - self.zeros[level] if one else position
            lo, hi = 0, self.n  # the largest position with at most ``wanted`` equal bits before it
            while lo < hi:
                mid = (lo + hi + 1) // 2
                ones = self._rank1(level, mid)
                lo, hi = (mid, hi) if (ones if one else mid - ones) <= wanted else (lo, mid - 1)
            position = lo
        return position

    def decode(self) -> np.ndarray:
        """All ids, by undoing the stable splits from the last plane to the first."""
        row = np.zeros(self.n, np.uint16 if len(self.zeros) <= 16 else np.uint32)
        for level in reversed(range(len(self.zeros))):
            one = np.unpackbits(self.planes[level], count=self.n, bitorder="little").view(bool)
            whole = np.empty_like(row)
            whole[~one] = row[:self.zeros[level]]
            whole[one] = row[self.zeros[level]:] | (1 << (len(self.zeros) - 1 - level))
            row = whole
        return row


def _printable_bytes() -> dict[int, str]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves, others from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class PieceCache:
    """Ids of the distinct pieces seen so far, learned in bulk.

    It only saves time, and starts anew when it holds ``most`` pieces.
    """

    def __init__(self, learn: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], most: int = CACHED_PIECES):
        self.learn, self.most = learn, most
        self._clear()

    def _clear(self) -> None:
        self.at: dict[str, int] = {}
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def ids_of(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``pieces`` in order, and how many ids lie before each piece and the end."""
        if len(self.at) > self.most:
            self._clear()
        coded = pieces.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        new = [piece for piece in distinct if piece not in self.at]
        if new:
            ids, sizes = self.learn(new)
            self.at.update(zip(new, range(len(self.at), len(self.at) + len(new))))
            self.ends = np.concatenate((self.ends, len(self.ids) + np.cumsum(sizes)))
            self.ids = np.concatenate((self.ids, ids))
        at = np.fromiter(map(self.at.__getitem__, distinct), np.int64, len(distinct))
        known = at[coded.indices.to_numpy()]
        starts = self.ends[known]
        sizes = self.ends[known + 1] - starts
        after = np.concatenate(([0], np.cumsum(sizes)))
        return self.ids[np.arange(after[-1]) + np.repeat(starts - after[:-1], sizes)], after


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space, once per distinct word part.

    White space splits a text before everything else, and so do the borders between letters and
    marks unless an apostrophe or a rarer mark touches them, so a text's ids are the ids of its parts in order. Runs of
    Latin letters or of ASCII marks go straight to the merge model, many at a time; all other
    parts take the whole tokenizer.
    """

    MARKS = r"[!-&(-/:-@\[-`{-~]"
    OTHER = r"[^\s\pL\pN!-&(-/:-@\[-`{-~]"
    SIMPLE = re.compile(rf"[a-zß-öø-ÿ]+|{MARKS}+")

    def __init__(self, path: str):
        self.whole = Tokenizer.from_file(path)
        self.whole.encode_special_tokens = True
        self.merges = Tokenizer(self.whole.model)
        self.merges.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        vocabulary = self.whole.get_vocab()
        self.bits = max(1, max(vocabulary.values()).bit_length())
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for piece, i in vocabulary.items() if piece.endswith("</w>")]] = True
        self.shown = _printable_bytes() | {32: " "}
        self.cache = PieceCache(self._learn)

    def _learn(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of ``parts`` in a row, and the number of ids of each."""
        simple = np.array([self.SIMPLE.fullmatch(part) is not None for part in parts])
        # The model closes each run with a word-end piece.
        mapped = " ".join(compress(parts, simple)).encode().decode("latin-1").translate(self.shown)
        ids = np.array(self.merges.encode(mapped, add_special_tokens=False).ids, np.uint32)
        ends = np.flatnonzero(self.closes[ids]) + 1 if len(ids) else np.zeros(0, np.int64)
        assert len(ends) == simple.sum()
        rest = [self.whole.encode(part, add_special_tokens=False).ids for part in compress(parts, ~simple)]
        sizes = np.zeros(len(parts), np.int64)
        sizes[simple], sizes[~simple] = np.diff(ends, prepend=0), [len(r) for r in rest]
        flat = np.empty(sizes.sum(), np.uint32)
        from_model = np.repeat(simple, sizes)
        flat[from_model], flat[~from_model] = ids, [i for r in rest for i in r]
        return flat, sizes

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in order, and the number of ids of each text."""
        column = pc.ascii_lower(pa.array(texts, pa.large_string()))
        apart = pc.replace_substring_regex(column, f"({self.MARKS}+)", r" \1 ")
        near = pc.match_substring_regex(column, f"{self.MARKS}{self.OTHER}|{self.OTHER}{self.MARKS}")
        split = pc.ascii_split_whitespace(pc.if_else(near, column, apart))
        flat, after = self.cache.ids_of(split.flatten())
        return flat, np.diff(after[split.offsets.to_numpy() - split.offsets[0].as_py()])


_ENCODERS: dict[str, WordEncoder] = {}


def _encoder(path: str) -> WordEncoder:
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]


def _block(doc_ids: list, lengths: list, parts: list, bits: int, shard: int, block: int, start: int) -> dict:
    ids = np.concatenate(parts)
    matrix = WaveletMatrix.build(ids, bits)
    return {"shard": shard, "block": block, "start": start, "doc_ids": doc_ids, "lengths": lengths,
            "n_tokens": len(ids), "bits": bits, "zeros": matrix.zeros,
            "planes": zstandard.ZstdCompressor(1).compress(matrix.planes.tobytes())}


def open_block(row) -> WaveletMatrix:
    """The wavelet matrix of one row of a token table."""
    raw = zstandard.ZstdDecompressor().decompress(row.planes)
    return WaveletMatrix(int(row.n_tokens), [int(z) for z in row.zeros],
                         np.frombuffer(raw, np.uint8).reshape(int(row.bits), -1))


def write_tokens(docs: DataFrame, tokenizer_path: str, end_id: int, path: str) -> None:
    """Encode ``docs`` (doc_id, text) and write the token table to ``path`` in document order.

    Each text gets ``end_id`` behind its ids; null and empty texts have only that. Null ids come
    first. A block closes after ``BLOCK_TOKENS`` ids, always between documents.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(tokenizer_path)
        shard, block, start = None, 0, 0
        doc_ids, lengths, parts, held = [], [], [], 0
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            ends = np.cumsum([len(t) for t in texts])
            cuts = np.unique(np.searchsorted(ends, np.arange(BATCH_CHARS, ends[-1], BATCH_CHARS)) + 1) if len(ends) else []
            for lo, hi in zip([0, *cuts], [*cuts, len(texts)]):
                if lo == hi:
                    continue
                flat, sizes = encoder.encode(texts[lo:hi])
                closed = np.insert(flat, np.cumsum(sizes), end_id)
                some = batch["doc_id"].iloc[lo:hi].tolist()
                shard = (-1 if some[0] is None or some[0] != some[0] else int(some[0])) if shard is None else shard
                doc_ids += some
                lengths += (sizes + 1).tolist()
                parts.append(closed)
                held += len(closed)
                if held >= BLOCK_TOKENS:
                    yield pd.DataFrame([_block(doc_ids, lengths, parts, encoder.bits, shard, block, start)])
                    block, start = block + 1, start + held
                    doc_ids, lengths, parts, held = [], [], [], 0
        if held:
            yield pd.DataFrame([_block(doc_ids, lengths, parts, encoder.bits, shard, block, start)])

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInPandas(encode, BLOCK_SCHEMA).write.parquet(path))


def _with_starts(blocks: DataFrame) -> DataFrame:
    """Blocks with ``start`` counted over the whole table; there is one row to add up per shard."""
    shards = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    bases = shards.select("shard", before.alias("base"))
    return blocks.join(bases, "shard").withColumn("start", F.col("start") + F.col("base")).drop("base")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a token table: doc_id, start, n_tokens and the crc32 of its ids.

    ``start`` counts the ids of all documents before it; the checksum is over little-endian
    unsigned 32-bit ids.
    """

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                raw = open_block(row).decode().astype("<u4").view(np.uint8)
                ends = np.cumsum(row.lengths)
                starts = ends - row.lengths
                yield pd.DataFrame({
                    "doc_id": pd.array(list(row.doc_ids), "Int64"), "start": starts + row.start,
                    "n_tokens": row.lengths,
                    "ids_crc32": [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(starts, ends)]})

    return _with_starts(spark.read.schema(BLOCK_SCHEMA).parquet(path)).mapInPandas(
        decode, "doc_id long, start long, n_tokens long, ids_crc32 long")


def find_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """Positions of ``token`` over the whole table, from rank and select alone: doc_id, position."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                matrix = open_block(row)
                at = np.array([matrix.select(token, k) for k in range(matrix.rank(token, matrix.n))], np.int64)
                owner = np.searchsorted(np.cumsum(row.lengths), at, side="right")
                yield pd.DataFrame({"doc_id": pd.array([row.doc_ids[i] for i in owner], "Int64"),
                                    "position": at + row.start})

    return _with_starts(spark.read.schema(BLOCK_SCHEMA).parquet(path)).mapInPandas(search, "doc_id long, position long")


def encode_and_read_back(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Write the token table in the shared folder and describe each document from the files."""
    path = new_location(docs.sparkSession, "tokens")
    write_tokens(docs, tokenizer_path, end_id, path)
    return read_documents(docs.sparkSession, path)
