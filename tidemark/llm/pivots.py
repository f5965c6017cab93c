"""Exact top-k inner products with a pivot table.

Distances from every vector to a set of pivots are computed once, with the blocks the vectors are
packed into. For a query q, a vector x and a pivot p the triangle inequality gives
``|d(q, p) - d(x, p)| <= d(q, x)``, and a lower bound on the distance is an upper bound on the inner
product. The rows of a block lie in the order of their nearest pivots, and each run of ``STEP_ROWS``
rows has one bound for a query. Runs are taken from the best bound down, each only with the queries
whose k-th score it can still beat, so the result is exact whatever the pivots are.

Queries meet candidates block by block: a task compares one block of each at a time, and only ``k``
rows per query and block leave it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import written

PIVOTS = 48
BLOCK_ROWS, QUERY_ROWS, STEP_ROWS = 4096, 512, 256


def _distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (x * x).sum(1)[:, None] + (pivots * pivots).sum(1)[None] - 2 * x @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def _pack(pivots: np.ndarray):
    """Rows (block, id, vector) of a sorted partition to one row per block with its pivot table,
    neighbours of the same pivot together."""

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        x = np.stack(rows["vector"].to_numpy()).astype(np.float64)
        table = _distances(x, pivots)
        order = np.lexsort((rows["id"], table.min(axis=1), table.argmin(axis=1)))
        return pd.DataFrame({"block": [rows["block"].iloc[0]], "ids": [rows["id"].to_numpy("<i8")[order].tobytes()],
                             "vectors": [x[order].tobytes()], "table": [table[order].tobytes()]})

    return pack


def highest_products(queries: np.ndarray, query_table: np.ndarray, x: np.ndarray, table: np.ndarray) -> np.ndarray:
    """For each query and each run of ``STEP_ROWS`` vectors, a score that no vector of the run exceeds."""
    starts = np.arange(0, len(x), STEP_ROWS)
    low, high = np.minimum.reduceat(table, starts), np.maximum.reduceat(table, starts)
    gap = np.zeros((len(queries), len(starts)))
    for to_pivot, nearest, farthest in zip(query_table.T, low.T, high.T):
        gap = np.maximum(gap, np.maximum(nearest - to_pivot[:, None], to_pivot[:, None] - farthest))
    norms = np.maximum.reduceat((x * x).sum(axis=1), starts)
    # Scores are whole numbers; half a unit covers the rounding of the bound.
    return (norms + (queries * queries).sum(axis=1)[:, None] - gap * gap) / 2 + 0.5


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, query_table: np.ndarray, x: np.ndarray,
                  ids: np.ndarray, table: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best vectors of a block for every query, never itself: the query's place in ``queries``,
    the vector's id and the score, by query and from the best score down."""
    bound = highest_products(queries, query_table, x, table)
    places, best_ids, best = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    to_beat = np.full(len(queries), -np.inf)
    for run in np.argsort(-bound.max(axis=0), kind="stable"):
        some = slice(run * STEP_ROWS, (run + 1) * STEP_ROWS)
        asked = np.flatnonzero(bound[:, run] >= to_beat)
        if not len(asked):
            continue
        scores = queries[asked] @ x[some].T
        place, column = np.nonzero((scores >= to_beat[asked, None]) & (query_ids[asked, None] != ids[some]))
        places = np.concatenate((places, asked[place]))
        best_ids, best = np.concatenate((best_ids, ids[some][column])), np.concatenate((best, scores[place, column]))
        order = np.lexsort((best_ids, -best, places))
        rank = np.arange(len(order)) - np.searchsorted(places[order], places[order])
        first = order[rank < k]
        places, best_ids, best = places[first], best_ids[first], best[first]
        full = rank[rank < k] == k - 1
        to_beat[places[full]] = best[full]
    return places, best_ids, best


def top_products(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The ``k`` highest inner products of each query with all other rows.

    ``vectors`` has ``id`` (unique) and ``vector``, an array of whole numbers; rows with a null
    vector or component take no part. ``is_query`` is a condition on ``id``. Returns ``query_id``,
    ``rank`` (from 1), ``id`` and ``score``, ties to the smaller id. The pivots are the ``PIVOTS``
    vectors with the smallest hash of their id; they change the speed and never the result.
    """
    spark = vectors.sparkSession
    # Stored, so that what the caller derives the vectors from is worked out once for all steps below.
    usable = written(spark, vectors.select("id", "vector").filter(
        F.col("id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda v: v.isNull())), "usable-vectors")
    chosen = usable.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).collect()
    if not chosen:
        return usable.select(F.col("id").alias("query_id"), F.lit(0).alias("rank"), "id", F.lit(0).cast("long").alias("score"))
    pivots = np.array([row["vector"] for row in chosen], np.float64)
    total = usable.count()

    def blocks(rows: DataFrame, count: int, size: int) -> DataFrame:
        n = max(1, -(-count // size))
        return written(spark, rows.withColumn("block", F.pmod(F.xxhash64("id", F.lit(5)), F.lit(n)).cast("int"))
                       .groupBy("block").applyInPandas(_pack(pivots), "block int, ids binary, vectors binary, table binary"),
                       "vector-blocks")

    candidates = blocks(usable, total, BLOCK_ROWS)
    asked = usable.filter(is_query)
    queries = blocks(asked, asked.count(), QUERY_ROWS)
    width, columns = len(pivots[0]), len(pivots)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def opened(row, prefix: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            return (np.frombuffer(getattr(row, prefix + "vectors")).reshape(-1, width),
                    np.frombuffer(getattr(row, prefix + "ids"), "<i8"),
                    np.frombuffer(getattr(row, prefix + "table")).reshape(-1, columns))

        for batch in batches:
            for row in batch.itertuples():
                queries = opened(row, "q_")
                places, ids, scores = best_in_block(*queries, *opened(row, ""), k)
                yield pd.DataFrame({"query_id": queries[1][places], "id": ids, "score": scores.astype(np.int64)})

    # Every query is compared with all rows: a block of vectors is moved once, and the few queries are copied to it.
    # The planner takes the copies for as small as the queries, and would broadcast them without the hint.
    every_block = F.explode(F.sequence(F.lit(0), F.lit(-(-total // BLOCK_ROWS) - 1)))
    meetings = queries.select(every_block.alias("block"), F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors"),
                              F.col("table").alias("q_table")).hint("merge").join(candidates, "block")
    found = meetings.mapInPandas(search, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")
