"""Near-duplicate documents by DartMinHash signatures and banded joining.

Every element of a weighted set owns a strip as wide as its weight. Hashed darts fall on all
strips alike, in order of a random rank; those inside a set's own strips are its darts. Keeping the
earliest dart per coordinate gives a signature whose coordinates agree with the probability of
the weighted Jaccard similarity, after looking at only a few darts per coordinate.

Documents whose signatures agree on a band of coordinates meet in a bucket. There the shingle sets
themselves are compared, every pair, in tiles of bounded size; a task reports each document's group
and not the pairs, so the output stays linear. Equal texts are one document throughout.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import connected_components, tiled, whole_groups, written
from tidemark.llm.words import mix, shingles, word_hashes

BANDS, BAND_ROWS = 25, 5
TILE_ROWS = 512
BATCH_SHINGLES = 1 << 16
FIRST_RANKS = 2.0 ** -5  # ranks of the first slab of darts; each further slab reaches twice as far


@cache
def _counts(area: float) -> np.ndarray:
    """Cumulated Poisson probabilities of the number of darts in a cell of ``area``."""
    k = np.arange(int(area + 12 * np.sqrt(area + 1) + 12))
    logs = k * np.log(area) - area - np.concatenate(([0.0], np.cumsum(np.log(k[1:]))))
    return np.cumsum(np.exp(logs))


def _throw(elements: np.ndarray, weights: np.ndarray, column: int, slab: int) -> tuple[np.ndarray, np.ndarray]:
    """Darts that land in one cell of the elements' strips: the element's place and the dart's hash.

    A dart's rank grows with its hash, so within a slab the smallest hash is the earliest dart.
    """
    left, width = (0.0, 1.0) if column == 0 else (2.0 ** (column - 1), 2.0 ** (column - 1))
    height = FIRST_RANKS if slab == 0 else FIRST_RANKS * 2.0 ** (slab - 1)
    wide = np.flatnonzero(weights > left)
    cell = mix(elements[wide] ^ mix(np.array([column * 64 + slab], np.uint64)))
    number = np.searchsorted(_counts(width * height), (cell >> np.uint64(11)) * 2.0 ** -53)
    some = np.flatnonzero(number)
    number = number[some]
    last = np.cumsum(number)
    nth = (np.arange(last[-1] if len(last) else 0) - np.repeat(last - number, number)).astype(np.uint64)
    dart, place = mix(np.repeat(cell[some], number) + nth), np.repeat(wide[some], number)
    across = left + width * ((mix(dart) >> np.uint64(11)) * 2.0 ** -53)
    inside = across < weights[place]
    return place[inside], dart[inside]


def dart_signatures(elements: np.ndarray, weights: np.ndarray, owners: np.ndarray, size: int) -> np.ndarray:
    """``size`` coordinates (at most 1024) for each weighted set; two sets agree on a share equal to their similarity.

    ``elements`` are 64-bit hashes, distinct within a set, ``weights`` are positive and ``owners``
    number the sets from 0 without gaps. Slabs of darts are thrown from the lowest ranks up, on the
    sets that still have empty coordinates, so a filled coordinate never changes.
    """
    if size > 1024:
        raise ValueError("a signature has at most 1024 coordinates")
    sets = int(owners.max()) + 1 if len(owners) else 0
    nothing = np.uint64(2 ** 64 - 1)
    signatures = np.full(sets * size, nothing)
    slab = 0
    while len(elements):
        columns = int(np.ceil(np.log2(max(1.0, weights.max())))) + 1
        empty, found = signatures == nothing, np.full(sets * size, nothing)
        for column in range(columns):
            place, dart = _throw(elements, weights, column, slab)
            # The low bits of a hash do not matter for its rank, so they choose the coordinate.
            spot = owners[place] * size + ((dart & np.uint64(2047)) * np.uint64(size) >> np.uint64(11)).astype(np.int64)
            np.minimum.at(found, spot, dart)
        signatures[empty] = found[empty]
        open_sets = (signatures.reshape(sets, size) == nothing).any(axis=1)
        left = open_sets[owners]
        elements, weights, owners = elements[left], weights[left], owners[left]
        slab += 1
    return signatures.reshape(sets, size)


def band_keys(texts: list[str]) -> list[np.ndarray]:
    """One key per band of each text's signature; none for a text without words."""
    keys: list[np.ndarray] = [np.zeros(0, np.int64)] * len(texts)
    waiting, held = [], 0
    sets = ((i, shingles(word_hashes(text))) for i, text in enumerate(texts))
    for i, elements in chain(sets, [(None, None)]):
        if elements is not None and len(elements):
            waiting.append((i, elements))
            held += len(elements)
        if waiting and (elements is None or held >= BATCH_SHINGLES):
            owners = np.repeat(np.arange(len(waiting)), [len(e) for _, e in waiting])
            rows = dart_signatures(np.concatenate([e for _, e in waiting]), np.ones(held), owners, BANDS * BAND_ROWS)
            key = np.arange(BANDS, dtype=np.uint64)[None]
            for r in range(BAND_ROWS):
                key = mix(key ^ rows[:, r::BAND_ROWS])
            for (j, _), row in zip(waiting, key.view(np.int64)):
                keys[j] = row
            waiting, held = [], 0
    return keys


def _sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"doc_id": batch["doc_id"], "copy": batch["copy"],
                            "bands": band_keys(batch["text"].fillna("").tolist())})


def _shingle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = [np.unique(shingles(word_hashes(t)).astype(np.uint32)).tobytes() for t in batch["text"]]
        yield pd.DataFrame({"doc": batch["doc_id"], "shingles": sets})


def linked(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, similarity: float) -> np.ndarray:
    """Group number of each set after joining all pairs (left, right) of enough similarity."""
    sizes = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    starts = np.cumsum(sizes) - sizes
    group, flags = np.arange(len(sets)), np.zeros(codes.max() + 1, np.int32)
    for i in np.flatnonzero(left):
        other = right & (group != group[i])
        if not other.any():
            continue
        mine = codes[starts[i]:starts[i] + sizes[i]]
        flags[mine] = 1
        common = np.add.reduceat(flags[codes], starts)
        flags[mine] = 0
        near = other & (common >= similarity * (sizes + sizes[i] - common) - 1e-9)
        if near.any():
            joined = np.isin(group, group[near]) | (group == group[i])
            group[joined] = group[joined].min()
    return group


def near_duplicate_classes(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Class of every document: ``doc_id``, ``class_id`` (the smallest id in it) and ``kept``.

    Two texts are linked if the Jaccard similarity of their five-word shingles is at least
    ``similarity``; classes are what links connect. Texts without words match only equal texts, and
    a null text matches nothing. ``kept`` marks the one document of each class that stays.
    ``doc_id`` must not be null; repeated ids fall in one class and keep all their rows.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text")
    sketches = written(spark, texts.withColumn("copy", F.md5("text"))
                       .mapInPandas(_sketch, "doc_id long, copy string, bands array<long>"), "sketches")
    firsts = written(spark, sketches.filter("copy is not null").groupBy("copy")
                     .agg(F.min("doc_id").alias("doc"), F.first("bands").alias("bands")), "distinct-texts")
    keys = firsts.select("doc", F.explode("bands").alias("key"))
    # Bands often gather the same documents again; such buckets are compared once.
    buckets = written(spark, keys.groupBy("key")
                      .agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("doc")).alias("x"),
                           F.bit_xor(F.xxhash64("doc", F.lit(1))).alias("y"))
                      .filter("n > 1").groupBy("n", "x", "y").agg(F.min("key").alias("key"))
                      .select("key", "n"), "buckets")
    members = written(spark, tiled(keys, buckets, ["key"], "doc", TILE_ROWS), "members")
    wanted = written(spark, members.select(F.col("doc").alias("doc_id")).distinct(), "wanted")
    sets = written(spark, texts.join(wanted, "doc_id", "left_semi")
                   .filter("text is not null").dropDuplicates(["doc_id"])
                   .mapInPandas(_shingle, "doc long, shingles binary"), "shingles")
    group = ["key", "tile_i", "tile_j"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, group):
            chunk = rows["chunk"].to_numpy()
            found = linked([np.frombuffer(s, np.uint32) for s in rows["shingles"]],
                           chunk == rows["tile_i"].iloc[0], chunk == rows["tile_j"].iloc[0], similarity)
            docs_here = rows["doc"].to_numpy()
            moved = found != np.arange(len(rows))
            yield pd.DataFrame({"a": docs_here[moved], "b": docs_here[found[moved]]})

    edges = (members.join(sets, "doc").select(*group, "chunk", "doc", "shingles")
             .repartition(*group).sortWithinPartitions(*group).mapInPandas(compare, "a long, b long"))
    components = connected_components(spark, edges)
    classes = written(spark, firsts.select("copy", "doc").join(components, F.col("doc") == F.col("node"), "left")
                      .select("copy", F.coalesce("component", "doc").alias("class_id")), "classes")
    class_id = F.coalesce("class_id", "doc_id")
    return (sketches.select("doc_id", "copy").join(classes, "copy", "left")
            .select("doc_id", class_id.alias("class_id"), (F.col("doc_id") == class_id).alias("kept")))
