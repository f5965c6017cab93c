"""Property graphs: vertices and edges as two DataFrames, and distances over links."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.sources.files import read_parquet, read_partition, stored, write_partition


def pick_row_by(df: DataFrame, key: str, order_col: str, cols: Sequence[str], largest: bool = True) -> DataFrame:
    """One row per key: the one with the largest (or smallest) ``order_col``, via ``max_by`` /
    ``min_by`` in a partially aggregated groupBy instead of a window over whole rows."""
    pick = F.max_by if largest else F.min_by
    packed = pick(F.struct(*[F.col(c) for c in cols]), F.col(order_col)).alias("_row")
    return df.groupBy(key).agg(packed).select(key, "_row.*")


def json_properties(props: dict[str, Column]) -> Column:
    """A JSON object of the given properties, keeping NULLs as JSON null."""
    return F.to_json(F.struct(*[c.alias(k) for k, c in props.items()]), {"ignoreNullFields": "false"})


def string_map_properties(props: dict[str, Column]) -> Column:
    """A string-to-string map; values are cast to text so mixed types never clash."""
    entries = []
    for k, c in props.items():
        entries += [F.lit(k), c.cast("string")]
    return F.create_map(*entries)


def build_vertices(df: DataFrame, identifier: Column, vertex_type: str, properties: Column) -> DataFrame:
    return df.select(identifier.alias("identifier"), F.lit(vertex_type).alias("type"),
                     properties.alias("properties"))


def build_edges(df: DataFrame, subject: Column, subject_type: str, obj: Column, object_type: str,
                edge_type: Column, properties: Column) -> DataFrame:
    return df.select(subject.alias("subject_identifier"), F.lit(subject_type).alias("subject_type"),
                     obj.alias("object_identifier"), F.lit(object_type).alias("object_type"),
                     edge_type.alias("edge_type"), properties.alias("properties"))


def cooccurrence_edges(rows: DataFrame, member: str, group: str, side: str, metric: str,
                       names: DataFrame | None = None, name_col: str = "player_name") -> DataFrame:
    """Pairs of members that share a group, once per pair (left id > right id), typed by
    whether their sides are equal ('shares_team') or not ('plays_against'; a NULL side is
    never equal), with groups counted and each side's metric summed. ``names`` has one row per member.

    This is an equi-join on the group with a residual inequality, so its size is the sum of
    squared group sizes: fine for rosters (tens of rows per game), and the reason rows are
    deduplicated before it. Only numbers and a flag are shuffled for every pair in a group; the
    edge's text and the names are added to the finished edges.
    """
    base = rows.select(member, group, side, metric)
    left = base.select(*[F.col(c).alias(f"l_{c}") for c in base.columns])
    right = base.select(*[F.col(c).alias(f"r_{c}") for c in base.columns])
    pairs = left.join(right, (F.col(f"l_{group}") == F.col(f"r_{group}"))
                      & (F.col(f"l_{member}") > F.col(f"r_{member}")))
    same = F.coalesce(F.col(f"l_{side}") == F.col(f"r_{side}"), F.lit(False))
    edges = pairs.groupBy(F.col(f"l_{member}").alias("subject_player_id"),
                          F.col(f"r_{member}").alias("object_player_id"), same.alias("_same")).agg(
        F.count(F.lit(1)).alias("num_games"),
        F.sum(F.col(f"l_{metric}")).cast("double").alias("left_points"),
        F.sum(F.col(f"r_{metric}")).cast("double").alias("right_points"))
    out = edges.select("subject_player_id", "object_player_id",
                       F.when(F.col("_same"), "shares_team").otherwise("plays_against").alias("edge_type"),
                       "num_games", "left_points", "right_points")
    for end in ("subject", "object") if names is not None else ():
        named = names.select(F.col(member).alias(f"{end}_player_id"), F.col(name_col).alias(f"{end}_player_name"))
        out = out.join(named, f"{end}_player_id", "left")
    return out


def shared_group_links(rows: DataFrame, member: str, groups: Sequence[str]) -> DataFrame:
    """Both directions of every distinct link between members that share a group, as (src, dst).
    Sized like ``cooccurrence_edges``; members with a NULL in ``groups`` share nothing."""
    members = rows.select(*groups, member).distinct()
    return (members.withColumnRenamed(member, "src").join(members.withColumnRenamed(member, "dst"), list(groups))
            .where(F.col("src") != F.col("dst")).select("src", "dst").distinct())


def hops_from(links: DataFrame, start: DataFrame, path: str) -> DataFrame:
    """The fewest links from the nodes of ``start`` (column ``node``) to every node in reach.

    Breadth first: each round joins the newest nodes to their links and stores those not met
    before under ``path/hops=<n>``, until a round finds none. Returns node and hops.
    """
    spark, schema = links.sparkSession, "node bigint, hops int"
    hops, frontier = 0, start
    while True:
        write_partition(frontier, path, "hops", hops)
        newest = read_partition(spark, path, "hops", hops, schema)
        reached = read_parquet(spark, path, schema)
        if newest.isEmpty():
            return reached
        frontier = (newest.join(links, F.col("node") == F.col("src")).select(F.col("dst").alias("node")).distinct()
                    .join(reached, "node", "left_anti"))
        hops += 1


def shared_group_weights(rows: DataFrame, member: str, groups: Sequence[str]) -> DataFrame:
    """Both directions of every link between members that share a group, as (src, dst) with the number
    of shared groups as ``weight``. Rows are one per member and group; sized like ``cooccurrence_edges``."""
    members = rows.select(*groups, member)
    return (members.withColumnRenamed(member, "src").join(members.withColumnRenamed(member, "dst"), list(groups))
            .where(F.col("src") != F.col("dst")).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight")))


def weighted_rank(nodes: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """Importance of every node (columns ``node`` and ``rank``, which sum to 1): a node passes ``damping``
    of its rank on to its neighbours in proportion to the weight of ``links`` (src, dst, weight), and the
    rest, like the rank of nodes without links, is spread evenly over all nodes.

    ``links`` holds both directions with equal weight. Messages then settle in about a third of the
    usual passes if each result is pushed on along its last change (Chebyshev's iteration). They are
    passed until no rank can be off by more than the share ``tolerance``. Every pass is stored, so the
    plan stays short and a lost executor costs one pass at most.
    """
    total = links.groupBy("src").agg(F.sum("weight").alias("_total"))
    shares = stored(links.join(total, "src").select("src", "dst", (F.col("weight") / F.col("_total")).alias("share")), "shares")
    n, linked = nodes.count(), total.count()
    if not n:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    # What every node gets from the even spread, and so the least rank.
    even = (1 - damping) / (n - damping * (n - linked))
    push = 1.0
    start = total.select(F.col("src").alias("node"), F.col("_total").cast("double").alias("weight"))
    ranks = nodes.select("node").join(start, "node", "left").select("node", "weight", F.lit(0.0).alias("before"), F.lit(1 / n).alias("now"))

    def passed(ranks: DataFrame, push: float) -> DataFrame:
        own = ranks.select("node", "weight", "before", "now", F.lit(0.0).alias("got"))
        received = ranks.join(shares, F.col("node") == F.col("src")).select(
            F.col("dst").alias("node"), F.lit(None).cast("double").alias("weight"), F.lit(0.0).alias("before"),
            F.lit(0.0).alias("now"), (F.col("now") * F.col("share")).alias("got"))
        return (own.unionByName(received).groupBy("node")
                .agg(F.max("weight").alias("weight"), F.sum("before").alias("_before"), F.sum("now").alias("before"),
                     (F.sum("got") * damping + even).alias("rank"))
                .select("node", "weight", "before", "rank",
                        (push * (F.col("rank") - F.col("_before")) + F.col("_before")).alias("now")))

    while True:
        ranks = stored(passed(ranks, push), "ranks")
        push = 1 / (1 - damping ** 2 / (2 if push == 1.0 else 4 / push))
        # Passing on keeps the weights as they are, so an error of at most their ``change`` fold shrinks evenly.
        change, light, held = ranks.agg(
            F.max(F.abs(F.col("rank") - F.col("before")) / F.col("weight")), F.max(F.col("weight") / F.col("rank")),
            F.sum(F.when(F.col("weight").isNotNull(), F.col("rank")))).first()
        if change is None or change * light * damping / (1 - damping) <= tolerance:
            rest = (1 - even * (n - linked)) / (held or 1.0)
            return ranks.select("node", (F.col("rank") * F.when(F.col("weight").isNull(), 1.0).otherwise(rest)).alias("rank"))
