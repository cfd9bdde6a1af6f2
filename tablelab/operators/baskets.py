"""Which items occur together in one basket, and how much more often than chance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelab.operators.rows import materialize


def item_pairs(baskets: DataFrame) -> DataFrame:
    """Every pair ``item_a < item_b`` within each sorted array ``items``.

    An item meets those after it in a row of its own, so that a large basket never has all its
    pairs in memory.
    """
    first = baskets.select("items", F.posexplode("items").alias("at", "item_a"))
    rest = F.slice("items", F.col("at") + 2, F.size("items"))
    return first.select("item_a", F.explode(rest).alias("item_b"))


def affinity(lines: DataFrame, basket: str, item: str) -> DataFrame:
    """How often two items share a basket: item_a < item_b, together, support, confidence_ab,
    confidence_ba and lift, for every pair that does so at least once.

    An item counts once in a basket, however many lines it has; lines without a basket or an
    item don't count.  Pairs are made from each basket's own set, not by joining the lines with
    themselves, so a very common item brings no rows together; they are counted where they are
    made before they are shuffled.
    """
    known = lines.filter(F.col(basket).isNotNull() & F.col(item).isNotNull())
    baskets = materialize(known.groupBy(basket).agg(F.array_sort(F.collect_set(item)).alias("items")).select("items"), "baskets")
    total = baskets.agg(F.count(F.lit(1)).cast("double")).scalar()
    holding = baskets.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    pairs = item_pairs(baskets).groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("together"))
    for side in ("a", "b"):
        pairs = pairs.join(holding.select(F.col("item").alias(f"item_{side}"), F.col("n").alias(f"n_{side}")), f"item_{side}")
    return pairs.select("item_a", "item_b", "together", (F.col("together") / total).alias("support"),
                        (F.col("together") / F.col("n_a")).alias("confidence_ab"), (F.col("together") / F.col("n_b")).alias("confidence_ba"),
                        (F.col("together") * total / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"))
