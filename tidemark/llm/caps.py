"""Near-duplicate vectors by spherical-cap filters.

Filter directions form a product code: the space, randomly rotated, is cut into two halves, each
half has its own random unit codewords, and every pair of codewords is a direction. A vector falls
into the cap of each direction whose inner product with it exceeds a threshold. Because the sum
splits over the halves, list decoding finds those directions without visiting the others. Similar
vectors share most of their caps, so a join on label and cap brings them together, and their exact
cosine decides.

A task counts a pair only in the first cap that both vectors share, and reports each vector's links
and group rather than the pairs. Exact copies of a vector travel as one row with a count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import connected_components, tiled, whole_groups, written

CAPS_PER_VECTOR = 24  # expected number of caps of a random vector
LEAST_CAPS = 24  # a vector far from all directions still falls into its nearest caps
CAP_ROWS = 256  # rows of the largest label that an average cap should gather
TILE_ROWS = 2048


@dataclass(frozen=True)
class CapCode:
    """A rotation, the codewords of both halves and the threshold of a cap."""
    rotation: np.ndarray
    left: np.ndarray
    right: np.ndarray
    threshold: float

    @classmethod
    def make(cls, dimensions: int, codewords: int, caps: float, seed: int = 7) -> CapCode:
        rng = np.random.default_rng(seed)
        half = max(1, dimensions // 2)
        rotation = np.linalg.qr(rng.normal(size=(dimensions, dimensions)))[0]
        words = [rng.normal(size=(codewords, n)) for n in (half, max(1, dimensions - half))]
        left, right = (w / np.linalg.norm(w, axis=1, keepdims=True) / np.sqrt(2) for w in words)
        share = min(0.5, caps / codewords ** 2)
        return cls(rotation, left, right, NormalDist().inv_cdf(1 - share) / np.sqrt(dimensions))

    def decode(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of ``unit`` and the caps they fall into, ascending within a row."""
        turned = unit @ self.rotation
        half = self.left.shape[1]
        a, b = turned[:, :half] @ self.left.T, turned[:, half:half + self.right.shape[1]] @ self.right.T
        # The best sums all lie among the best codewords of either half.
        top_a, top_b = (np.partition(s, -LEAST_CAPS, axis=1)[:, -LEAST_CAPS:] for s in (a, b))
        sums = (top_a[:, :, None] + top_b[:, None]).reshape(len(a), -1)
        reach = np.minimum(self.threshold, np.partition(sums, -LEAST_CAPS, axis=1)[:, -LEAST_CAPS]) - 1e-12
        # A left codeword is followed up only if the best right one can still reach the threshold.
        row, i = np.nonzero(a + b.max(axis=1, keepdims=True) >= reach[:, None])
        hit, j = np.nonzero(a[row, i][:, None] + b[row] >= reach[row][:, None])
        return row[hit], i[hit] * len(self.right) + j


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _link(rows: pd.DataFrame, code: CapCode, least: float) -> pd.DataFrame:
    """Links of the vectors of one tile of one cap, each pair counted in its first common cap only."""
    x, copies, ids = _unit(rows["vector"]), rows["copies"].to_numpy(), rows["id"].to_numpy()
    chunk, cap = rows["chunk"].to_numpy(), rows["cap"].iloc[0]
    left, right = np.flatnonzero(chunk == rows["tile_i"].iloc[0]), np.flatnonzero(chunk == rows["tile_j"].iloc[0])
    close = x[left] @ x[right].T >= least
    close &= left[:, None] != right[None]
    i, j = np.nonzero(close)
    near = np.unique(np.concatenate((left[i], right[j])))
    group = np.arange(len(rows))
    links = np.zeros(len(rows), np.int64)
    if len(near):
        owner, caps = code.decode(x[near])
        earlier = caps < cap
        names, at = np.unique(caps[earlier], return_inverse=True)
        member = np.zeros((len(rows), len(names)), np.float32)
        member[near[owner[earlier]], at] = 1
        first = close & (member[left] @ member[right].T < 0.5)
        links[left] += first @ copies[right]
        if rows["tile_i"].iloc[0] != rows["tile_j"].iloc[0]:
            links[right] += copies[left] @ first
        for a in np.unique(i):
            joined = np.isin(group, np.append(group[right[close[a]]], group[left[a]]))
            group[joined] = group[joined].min()
    kept = (links > 0) | (group != np.arange(len(rows)))
    return pd.DataFrame({"id": ids[kept], "links": links[kept], "root": ids[group[kept]]})


def link_vectors(df: DataFrame, row_id: str, vector: str, label: str, least: float = 0.93) -> DataFrame:
    """Link vectors of equal label whose cosine, in double precision, is at least ``least``.

    Returns one row per input row: ``row_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (smallest id reachable by links) and ``kept`` (it is its own component's id).
    Rows with a null label, and vectors that are null, empty, zero or hold null or non-finite
    components, link with nothing. Vectors of another length than the first are an error.
    """
    spark = df.sparkSession
    usable = (F.col(label).isNotNull() & F.col(vector).isNotNull() & (F.size(vector) > 0)
              & ~F.exists(vector, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
              & F.exists(vector, lambda v: v != 0))
    rows = df.select(F.col(row_id).alias("row"), F.col(label).alias("label"), F.col(vector).alias("vector"),
                     F.coalesce(usable, F.lit(False)).alias("usable"))
    distinct = written(spark, rows.filter("usable").groupBy("label", "vector")
                       .agg(F.min("row").alias("id"), F.count(F.lit(1)).alias("copies")), "vectors")
    largest = distinct.groupBy("label").count().agg(F.max("count")).first()[0]
    if largest is None:
        return df.select(row_id, F.lit(0).cast("long").alias("n_links"),
                         F.col(row_id).alias("component_id"), F.lit(True).alias("kept"))
    codewords = int(np.ceil(np.sqrt(max(LEAST_CAPS ** 2, largest * CAPS_PER_VECTOR / CAP_ROWS))))
    code = CapCode.make(len(distinct.first()["vector"]), codewords, CAPS_PER_VECTOR)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 1024):
                part = batch.iloc[start:start + 1024]
                owner, caps = code.decode(_unit(part["vector"]))
                yield part[["id", "label"]].iloc[owner].assign(cap=caps)

    kind = dict(distinct.dtypes)
    caps = distinct.mapInPandas(decode, f"id {kind['id']}, label {kind['label']}, cap long")
    caps = written(spark, caps, "caps")
    sizes = caps.groupBy("label", "cap").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    group = ["label", "cap", "tile_i", "tile_j"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for tile in whole_groups(batches, group):
            yield _link(tile, code, least)

    found = written(spark, tiled(caps, sizes, ["label", "cap"], "id", TILE_ROWS)
                    .join(distinct.select("id", "vector", "copies"), "id")
                    .repartition(*group).sortWithinPartitions(*group)
                    .mapInPandas(compare, f"id {kind['id']}, links long, root {kind['id']}"), "links")
    components = connected_components(spark, found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = written(spark, distinct.join(links, "id", "left")
                      .join(components, F.col("id") == F.col("node"), "left")
                      .select("label", "vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n"),
                              F.coalesce("component", "id").alias("component")), "classes")
    component = F.coalesce("component", "row")
    return (rows.join(classes, ["label", "vector"], "left")
            .select(F.col("row").alias(row_id), F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), (F.col("row") == component).alias("kept")))
