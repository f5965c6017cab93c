"""A Merkle manifest of a dataset: one digest for all rows, and a short proof for each of them.

Every source is a tree over its rows, and the roots of the sources are the leaves of one more tree.
``RUN`` consecutive nodes give their parent. Only every second level is stored, in blocks of
``BLOCK`` consecutive nodes, each the whole bottom of an aligned subtree. A proof needs the levels
between as well: they are computed again from the block below, used for the siblings of all its
nodes and dropped. So the stored nodes are few, a block is bounded, and a lost task repeats only
its own blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import numbered, written

RUN_BITS = 4
RUN = 1 << RUN_BITS
LEVELS = 2
BLOCK_BITS = LEVELS * RUN_BITS
BLOCK = 1 << BLOCK_BITS
DIGEST_CHARS = 64
STEP = "struct<before: string, after: string>"


def row_digest(values: list[Column]) -> Column:
    """SHA-256 of a row. Each value goes in as its byte count, a colon and its text, a null as a dash,
    so that no two different rows give the same input."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t), F.lit(":"), t))
                             for t in texts]), 256)


def fold(digest: Column, path: Column) -> Column:
    """The root that a leaf's digest and the siblings on its path give."""
    return F.aggregate(path, digest, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def siblings(path: Column) -> Column:
    """The digests of a path as one text, from the leaf's level up, left to right."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), "")


def _with_levels(blocks: DataFrame) -> DataFrame:
    """Compute the levels between two stored ones: ``runs1``, ``runs2``, ... hold the digests of each run
    of siblings as one text, null above the root of a small tree; ``top`` is the block's ancestor."""
    blocks = blocks.withColumns({"level0": F.col("members.digest"), "width0": F.col("width")})
    for i in range(1, LEVELS + 1):
        below, open_ = F.col(f"level{i - 1}"), F.col(f"width{i - 1}") > 1
        runs = F.transform(F.sequence(F.lit(0), F.shiftright(F.size(below) - 1, RUN_BITS)),
                           lambda run: F.array_join(F.slice(below, run * RUN + 1, RUN), ""))
        blocks = (blocks.withColumn(f"runs{i}", F.when(open_, runs))
                  .withColumn(f"level{i}", F.when(open_, F.transform(f"runs{i}", lambda r: F.sha2(r, 256))).otherwise(below))
                  .withColumn(f"width{i}", F.shiftright(F.col(f"width{i - 1}") + (RUN - 1), RUN_BITS)))
    return blocks.withColumn("top", F.col(f"level{LEVELS}")[0])


def build_trees(spark: SparkSession, leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Store the trees of ``leaves``: ``tree``, ``place`` (from 0 in its tree), ``width`` (leaves of the
    tree) and ``member``, a struct that starts with the ``digest``.

    Returns the stored levels from the leaves up, and the root of each tree as ``tree`` and ``digest``.
    """
    widest = leaves.agg(F.max("width")).first()[0] or 0
    levels, nodes = [], leaves
    while True:
        blocks = (nodes.groupBy("tree", F.shiftright("place", BLOCK_BITS).alias("block"))
                  .agg(F.max("width").alias("width"), F.array_sort(F.collect_list(F.struct("place", "member"))).alias("m"))
                  .select("tree", "block", "width", F.col("m.member").alias("members")))
        levels.append(written(spark, blocks, "tree-level"))
        nodes = _with_levels(levels[-1]).select("tree", F.col("block").alias("place"), F.col(f"width{LEVELS}").alias("width"),
                                                F.struct(F.col("top").alias("digest")).alias("member"))
        if widest <= BLOCK:
            return levels, nodes.select("tree", "member.digest")
        widest = -(-widest // BLOCK)


def extract_paths(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The siblings on the way from every leaf up: columns of the leaf's ``member``, ``path``, and what else
    ``roots`` has. ``roots`` gives for each ``tree`` the ``path`` from its root on."""
    above = roots.withColumn("block", F.lit(0).cast("long"))
    carried = [c for c in roots.columns if c not in ("tree", "path")]
    for depth, level in reversed(list(enumerate(levels))):
        rows = (_with_levels(level).join(above, ["tree", "block"])
                .select("tree", "block", "path", *carried, *[f"runs{i}" for i in range(1, LEVELS + 1)],
                        F.posexplode("members").alias("at", "member")))
        steps = []
        for i in range(1, LEVELS + 1):
            run = F.col(f"runs{i}")[F.shiftright("at", i * RUN_BITS)]
            slot = F.shiftright("at", (i - 1) * RUN_BITS).bitwiseAND(F.lit(RUN - 1))
            step = F.struct(F.substring(run, F.lit(1), slot * DIGEST_CHARS).alias("before"),
                            F.substring(run, (slot + 1) * DIGEST_CHARS + 1, F.lit(RUN * DIGEST_CHARS)).alias("after"))
            steps.append(F.when(F.col(f"runs{i}").isNull(), F.array().cast(f"array<{STEP}>")).otherwise(F.array(step)))
        path = F.concat(*steps, "path").alias("path")
        if depth:
            above = rows.select("tree", (F.col("block") * BLOCK + F.col("at")).alias("block"), path, *carried)
    return rows.select("member.*", path, *carried)


def manifest(docs: DataFrame, columns: list[str], source: str = "source", row_id: str = "doc_id",
             extra: dict[str, Column] | None = None) -> DataFrame:
    """Proof of every row: ``row_id``, ``leaf``, ``path``, ``subroot`` (of its source) and ``root`` (of all rows).

    A leaf is the digest of ``columns``. Rows of a source are in order of ``row_id``, nulls first and rows with
    the same id by digest; equal rows are leaves of their own. Null is a source like others and comes first.
    An empty table has no proofs. ``extra`` adds columns computed from the row.
    """
    spark = docs.sparkSession
    extra = extra or {}
    rows = written(spark, docs.select(F.col(source).cast("string").alias("_source"), F.col(row_id).alias("_id"),
                                      row_digest([F.col(c) for c in columns]).alias("digest"),
                                      F.struct(F.lit(0).alias("_"), *[c.alias(n) for n, c in extra.items()]).alias("more")),
                   "row-digests")
    rows = numbered(spark, rows, ["_source", "_id", "digest"], "position")
    sources = rows.groupBy("_source").agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("width"))
    sources = written(spark, numbered(spark, sources, ["_source"], "tree"), "sources")
    # With few sources the planner broadcasts them; with many it splits the rows of a large one.
    leaves = rows.join(sources.withColumnRenamed("_source", "_named"), F.col("_source").eqNullSafe(F.col("_named"))).select(
        "tree", (F.col("position") - F.col("first")).alias("place"), "width", F.struct("digest", "_id", "more").alias("member"))
    levels, subroots = build_trees(spark, leaves)
    subroots = written(spark, subroots, "subroots")
    tops, root = build_trees(spark, subroots.select(
        F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(sources.count()).cast("long").alias("width"),
        F.struct("digest", "tree").alias("member")))
    root = root.select("tree", F.col("digest").alias("root"), F.array().cast(f"array<{STEP}>").alias("path"))
    paths = extract_paths(tops, root).withColumnRenamed("digest", "subroot")
    return extract_paths(levels, paths).select(F.col("_id").alias(row_id), F.col("digest").alias("leaf"), "path",
                                               "subroot", "root", *[F.col(f"more.{n}").alias(n) for n in extra])
