"""Mix sources by temperature and realise the mix with budgeted permutations.

Source weights are token shares raised to an exponent and normalised: 1 keeps the natural mix, 0
makes all sources equal. The exponent is bisected until the mix meets a target entropy or until no
source is repeated more often than allowed. A source's budget is then spent in epochs: whole
passes, and for the rest the first blocks of a permutation of its documents. The block in which a
budget ends is counted again more finely, so budgets are met to about a millionth of a source
without sorting it or gathering it anywhere.
"""

from __future__ import annotations

from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import small_table

BLOCK_BITS = 10
KEY_BITS = 3 * BLOCK_BITS


def temperature_weights(tokens: dict[str, int], exponent: float) -> dict[str, float]:
    """Normalised weights of the sources at an exponent."""
    total = sum(tokens.values())
    raised = {s: exp(exponent * log(n / total)) for s, n in tokens.items()}
    scale = sum(raised.values())
    return {s: r / scale for s, r in raised.items()}


def find_exponent(tokens: dict[str, int], budget: float, max_repeats: float | None = None,
                  entropy: float | None = None) -> float:
    """The least exponent from 0 to 1 whose mix meets all given limits.

    ``entropy`` (in nats) is an upper target: flatter mixes have more. If even the natural mix
    repeats a source more than ``max_repeats`` times, the budget is to blame and 1 is returned.
    """

    def meets(exponent: float) -> bool:
        weights = temperature_weights(tokens, exponent)
        return ((max_repeats is None or max(w * budget / tokens[s] for s, w in weights.items()) <= max_repeats)
                and (entropy is None or -sum(w * log(w) for w in weights.values() if w) <= entropy))

    if meets(0):
        return 0.0
    low, high = 0.0, 1.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (low, middle) if meets(middle) else (middle, high)
    return high


def _key(row_id: str, seed: int) -> Column:
    """A document's place in the permutation, the same in every pass over the data."""
    return F.shiftrightunsigned(F.xxhash64(F.col(row_id), F.lit(seed)), 64 - KEY_BITS).cast("long")


def _end_blocks(rows: DataFrame, rest: dict[str, float], counted: list) -> dict[str, int]:
    """For each source the key at which the blocks before it have spent ``rest`` tokens."""
    start = {s: 0 for s in rest}
    for level in range(1, 4):
        width = 1 << (KEY_BITS - level * BLOCK_BITS)
        blocks: dict[str, dict[int, int]] = {s: {} for s in rest}
        for row in counted:
            blocks[row["source"]][row["block"]] = row["tokens"]
        for source, left in rest.items():
            block = 0
            while block < 1 << BLOCK_BITS and blocks[source].get(block, 0) <= left:
                left -= blocks[source].get(block, 0)
                block += 1
            rest[source] = left
            start[source] += block * width
        if level == 3:
            break
        ends = [{"source": s, "from": k} for s, k in start.items()]
        counted = (rows.join(F.broadcast(small_table(rows.sparkSession, ends, "source string, from long")), "source")
                   .filter((F.col("key") >= F.col("from")) & (F.col("key") < F.col("from") + width))
                   .groupBy("source", F.expr(f"cast((key - from) div {width >> BLOCK_BITS} as int)").alias("block"))
                   .agg(F.sum("tokens").alias("tokens")).collect())
    return start


def mix_sources(docs: DataFrame, tokens: Column, source: str = "source", row_id: str = "doc_id",
                budget_share: float = 1.0, max_repeats: float | None = None, entropy: float | None = None,
                seed: int = 17) -> DataFrame:
    """Repeat and leave out documents so that the sources meet their temperature weights.

    The token budget is ``budget_share`` times the tokens of ``docs``. Returns the columns of
    ``docs``, once per epoch a document is in, with ``epoch`` (from 0) and ``block`` (its block of
    that epoch's permutation; reading blocks in order gives a shuffled mix). Null sources count as
    the empty source; documents without tokens follow their source. An empty table stays empty.
    The number of sources is assumed small: their totals are the only rows the plan waits for.
    """
    spark = docs.sparkSession
    named = F.coalesce(F.col(source).cast("string"), F.lit(""))
    rows = docs.select(named.alias("source"), _key(row_id, seed).alias("key"),
                       F.coalesce(tokens, F.lit(0)).cast("long").alias("tokens"))
    first = (rows.groupBy("source", F.shiftright("key", KEY_BITS - BLOCK_BITS).cast("int").alias("block"))
             .agg(F.sum("tokens").alias("tokens")).collect())
    totals: dict[str, int] = {}
    for row in first:
        totals[row["source"]] = totals.get(row["source"], 0) + row["tokens"]
    filled = {s: n for s, n in totals.items() if n}
    budget = budget_share * sum(filled.values())
    weights = temperature_weights(filled, find_exponent(filled, budget, max_repeats, entropy)) if filled else {}
    passes = {s: int(weights[s] * budget / n + 1e-9) for s, n in filled.items()}
    rest = {s: max(0.0, weights[s] * budget - passes[s] * n) for s, n in filled.items()}
    ends = _end_blocks(rows, rest, [r for r in first if r["source"] in filled]) if filled else {}
    plan = [{"_source": s, "_passes": passes.get(s, 1), "_end": ends.get(s, 0)} for s in totals]
    # One row per source.
    chosen = F.broadcast(small_table(spark, plan, "_source string, _passes int, _end long"))
    copies = F.col("_passes") + F.when(_key(row_id, seed) < F.col("_end"), 1).otherwise(0)
    # The partial pass follows the permutation that was budgeted, whole passes draw their own.
    draw = F.when(F.col("epoch") == F.col("_passes"), _key(row_id, seed)).otherwise(
        F.shiftrightunsigned(F.xxhash64(F.col(row_id), F.lit(seed), F.col("epoch")), 64 - KEY_BITS))
    kept = [c for c in docs.columns if c not in ("epoch", "block")]
    return (docs.select(*kept).join(chosen, named == F.col("_source"))
            .filter(copies > 0).withColumn("epoch", F.explode(F.sequence(F.lit(0), copies - 1)))
            .select(*kept, "epoch", F.shiftright(draw, KEY_BITS - BLOCK_BITS).cast("int").alias("block")))
