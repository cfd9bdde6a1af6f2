"""Mixing sources to target weights by pivotal dependent rounding."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.llm.texts import documents, word_count
from tablelab.operators.rows import consecutive_position, materialize
from tablelab.session import ship_package

#: Documents, or residuals of the level below, that one step of the reduction tree combines.
FAN_IN = 4096


def text_hash() -> Column:
    """Tells documents apart that share a doc_id or have none."""
    return F.xxhash64("text").alias("text_hash")


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """Source, source_size and target for each source of ``sizes`` (source, size).

    Sources in code-point order, null last, take ``weights`` in turn and share the total size by
    them.  A target stops at ``max_repeats`` times its source's size; what is over is shared
    again among the others until no target is above.  Each pass sums over the sources and
    brings two numbers to the driver.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = consecutive_position(totals, [F.col("source").asc_nulls_last()], "place")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighted = ranked.withColumn("weight", F.get(cycle, (F.col("place") % len(weights)).cast("int")))
    size, weight, cap = F.col("source_size"), F.col("weight"), F.col("source_size") * F.lit(float(max_repeats))
    total, share = weighted.agg(F.sum(size), F.sum(weight)).first() or (0, 0)
    unit = (total or 0) / (share or 1)
    while True:
        full = cap <= weight * F.lit(unit)
        taken, share = weighted.agg(F.sum(F.when(full, cap)), F.sum(F.when(~full, weight))).first()
        if not share or taken is None or (total - taken) / share <= unit:
            break
        unit = (total - taken) / share
    return weighted.select("source", "source_size", F.least(cap, weight * F.lit(unit)).alias("target"))


def pivot(group: pd.DataFrame, seed: int) -> pd.DataFrame:
    """Round the fractional copies of a group, leaving at most one.

    Two documents at a time exchange words until one has a whole number of copies; the chances
    of the two directions keep each document's expected copies as they were.
    """
    group = group.sort_values(["doc_id", "source", "text_hash"], kind="stable", ignore_index=True)
    part, size, copies = (group[c].to_numpy(copy=True) for c in ("part", "size", "copies"))
    first = int(group["doc_id"].fillna(-1).iloc[0]) & (2**63 - 1)
    random, i = np.random.default_rng([seed, first, len(group)]).random(len(group)), None
    for j in range(len(group)):
        if i is None:
            i = j
            continue
        up = min(size[i] * (1 - part[i]), size[j] * part[j])
        down = min(size[i] * part[i], size[j] * (1 - part[j]))
        gain = up if random[j] * (up + down) < down else -down
        part[i] += gain / size[i]
        part[j] -= gain / size[j]
        gaps = {k: abs(part[k] - round(part[k])) for k in (i, j)}
        for k, gap in gaps.items():
            if gap <= max(1e-12, min(gaps.values())):
                copies[k] += round(part[k])
                part[k] = 0.0
        i = next((k for k in (i, j) if part[k]), None)
    return group.assign(part=part, copies=copies)


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3, seed: int = 7) -> DataFrame:
    """How often to take each document so that sources reach their target shares of the words.

    Returns doc_id, source, text_hash, size (words), source_size, target and copies.  A document's expected
    copies are its source's target over its size; rounding keeps each source within about one
    document of its target.  Documents are combined in groups of ``FAN_IN``, then what these
    leave open in groups again, up to one group per source, so a source of any size never meets
    in one task.  The same rows give the same copies.

    Rows that share doc_id, source and text (``text_hash``) count as one document and are taken together;
    others are apart, also if they have no doc_id.  Documents without words get no copy, and a source
    without any takes no part.
    """
    spark = docs.sparkSession
    ship_package(spark)
    document = ["doc_id", "source", "text_hash"]
    sized = docs.select("doc_id", "source", text_hash(), word_count(F.col("text")).alias("size"))
    sized = materialize(sized.groupBy(*document).agg(F.sum("size").alias("size")), "sizes")
    sources = source_targets(sized, weights, max_repeats)
    counted = sized.groupBy("source").agg(F.count(F.lit(1)).alias("n")).withColumnRenamed("source", "s")
    sources = materialize(sources.join(counted, F.col("source").eqNullSafe(F.col("s"))).select(
        F.col("s"), "source_size", "target", F.ceil(F.col("n") / FAN_IN).alias("groups")), "targets")
    repeats = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    copies = F.when(F.col("size") > 0, F.floor(repeats)).otherwise(0)
    level = sized.join(sources, F.col("source").eqNullSafe(F.col("s"))).select(
        *document, "size", "source_size", "target", copies.cast("bigint").alias("copies"),
        F.when(F.col("size") > 0, repeats - F.floor(repeats)).otherwise(0.0).alias("part"),
        F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text_hash"), F.col("groups")).alias("bucket"))
    groups = sources.agg(F.max("groups")).first()[0] or 0
    settled = []
    while True:
        level = level.withColumn("group", F.col("bucket"))
        rounded = level.filter("part > 0").groupBy("source", "group").applyInPandas(
            lambda group: pivot(group, seed), level.schema)
        level = materialize(level.filter("part = 0").unionByName(rounded), "rounded")
        if groups <= 1:
            break
        settled.append(level.filter("part = 0"))
        level = level.filter("part > 0").withColumn("bucket", F.floor(F.col("bucket") / FAN_IN))
        groups = -(-groups // FAN_IN)
    chance = F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id", "text_hash"), F.lit(1 << 30)) / float(1 << 30)
    out = level.withColumn("copies", F.col("copies") + F.when(chance < F.col("part"), 1).otherwise(0))
    for done in settled:
        out = out.unionByName(done)
    return out.select(*document, "size", "source_size", "target", "copies")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from each document."""
    return mix_sources(documents(spark, data_dir)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")
