"""Row-level table operators: copies, validation with quarantine, latest-per-key, numbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelab.session import run_dir


def scalars(one_row: DataFrame) -> dict[str, Column]:
    """Each column of a one-row table as a field of one scalar subquery.

    The whole row is a single struct-valued subquery, run once and reused wherever a field is
    referenced; the values are inlined into the consuming expressions, so attaching statistics
    to rows needs no join at all.
    """
    packed = one_row.select(F.struct(*[F.col(c) for c in one_row.columns]).alias("row")).scalar()
    return {c: packed.getField(c) for c in one_row.columns}


def group_scalars(grouped: DataFrame, key: str) -> dict[str, Column]:
    """Columns of a table with one row per value of ``key``, looked up by the row's own ``key``.

    The table becomes one map, a scalar subquery: attaching statistics of a few groups to any
    number of rows needs no join, and a large group stays spread over its partitions.
    """
    rest = [c for c in grouped.columns if c != key]
    entries = F.collect_list(F.struct(F.struct(F.col(key)).alias("k"), F.struct(*rest).alias("v")))
    found = F.element_at(grouped.agg(F.map_from_entries(entries)).scalar(), F.struct(F.col(key)))
    return {c: found.getField(c) for c in rest}


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Compute ``df`` once into a new Parquet folder under the shared checkpoint folder and
    return it read back.

    Used where an expensive intermediate has several consumers (a total and the rows it
    filters, counts and the rows they number): each consumer then scans the written rows
    instead of re-running the upstream plan, and lost executors cost a re-read, not a
    recomputation.
    """
    spark = df.sparkSession
    folder = run_dir(spark, name)
    df.write.mode("errorifexists").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def drop_copies(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """One row per key, for tables where rows equal in ``key`` are copies of each other.

    ``dropDuplicates`` aggregates partially before the shuffle, so a key delivered many times
    collapses map-side instead of piling up in one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)


def first_failing_check(checks: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first check whose *pass* condition is not true, or null when all pass.

    A pass condition that is null counts as failing, so a null never slips through.
    """
    reason = F.lit(None).cast("string")
    for name, passes in reversed(list(checks)):
        reason = F.when(F.coalesce(passes, F.lit(False)), reason).otherwise(F.lit(name))
    return reason


def with_membership(df: DataFrame, key: str, dim: DataFrame, dim_key: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: whether ``df[key]`` occurs in ``dim[dim_key]``.

    A left join on the distinct dimension keys; the planner broadcasts the dimension only when
    its measured size is under the broadcast threshold, and shuffles both sides otherwise.
    """
    keys = dim.select(F.col(dim_key).alias("__member_key")).distinct().withColumn("__member", F.lit(True))
    joined = df.join(keys, df[key] == keys["__member_key"], "left")
    return joined.withColumn(flag, F.coalesce(F.col("__member"), F.lit(False))).drop("__member_key", "__member")


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """The row with the greatest ``order_col`` for each key (rows tied on it must be copies).

    ``max_by`` over a struct of the remaining columns is an ordinary aggregate, so it runs as a
    partial aggregate before the shuffle and one hot key cannot overload a task.
    """
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in rest])
    picked = df.groupBy(*keys).agg(F.max_by(packed, F.col(order_col)).alias("__row"))
    return picked.select(*[F.col(k) for k in keys], *[F.col(f"__row.{c}").alias(c) for c in rest]).select(*df.columns)


def consecutive_position(df: DataFrame, order_cols: Sequence[str | Column], name: str = "position",
                         partition_cols: Sequence[str] = (), base: int = 0,
                         num_partitions: int | None = None) -> DataFrame:
    """Number rows consecutively (from ``base``) in ``order_cols`` order, within each group of
    ``partition_cols``, without sending a group to a single task.

    The rows are range-partitioned on the sort key, sorted inside each partition and written
    once.  What a partition adds to its own row numbers is one number, so all of them form an
    array that the rows look up by partition: no join and no second shuffle of the rows.  Groups
    are numbered from where each begins in that order; they must be few (one number each).  The
    order must be total (end ``order_cols`` with a unique key) so that the numbering is repeatable.
    """
    groups = list(partition_cols)
    keys = [*[F.col(g) for g in groups], *[F.col(c) if isinstance(c, str) else c for c in order_cols]]
    # Without an explicit count, adaptive execution may merge adjacent ranges; a merged
    # partition is still one contiguous, sorted range, so the numbers stay right.
    shuffled = df.repartitionByRange(num_partitions, *keys) if num_partitions else df.repartitionByRange(*keys)
    ranged = materialize(
        shuffled
        .sortWithinPartitions(*keys)
        .withColumn("__pid", F.spark_partition_id())
        .withColumn("__mid", F.monotonically_increasing_id()),
        "numbered")
    stats = ranged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"), F.min("__mid").alias("__first"))
    before = F.sum("__n").over(Window.orderBy("__pid")) - F.col("__n")
    shifts = stats.select("__pid", (before - F.col("__first")).alias("__shift"))
    # An array indexed by partition number, with a gap filled for each partition without rows.
    last = stats.agg(F.coalesce(F.max("__pid"), F.lit(0))).scalar()
    every = df.sparkSession.range(1).select(F.explode(F.sequence(F.lit(0), last)).alias("__pid"))
    table = every.join(shifts, "__pid", "left").agg(
        F.array_sort(F.collect_list(F.struct("__pid", "__shift"))).alias("t")).select(F.col("t.__shift")).scalar()
    position = F.col("__mid") + F.element_at(table, F.col("__pid") + 1)
    if groups:
        starts = ranged.groupBy(*groups).agg(F.min(position).alias("__start"))
        entries = F.collect_list(F.struct(F.struct(*groups).alias("k"), F.col("__start").alias("v")))
        position = position - F.element_at(starts.agg(F.map_from_entries(entries)).scalar(), F.struct(*groups))
    return ranged.withColumn(name, (position + F.lit(base)).cast("bigint")).drop("__pid", "__mid")


def above_mean(df: DataFrame, value: str, written: bool = False) -> DataFrame:
    """Rows whose ``value`` is strictly above the mean of the non-null values.

    Compared exactly as ``value * count > total`` (no division, so no rounding can move a
    row).  The total and count are scalar subqueries (one row, computed once).  Unless ``written`` says it
    already is a written table, ``df`` is written once first, so the total and the filtered
    rows come from one evaluation of its plan.
    """
    if not written:
        df = materialize(df, "above_mean")
    s = scalars(df.agg(F.sum(value).alias("total"), F.count(value).alias("count")))
    return df.filter(F.col(value) * s["count"] > s["total"])
