"""URL filters by dated lists: was a page's host on a list when the page was fetched?"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def url_host(url: Column) -> Column:
    """Host of a URL in lower case, without user, port or final dot; null if there is none."""
    host = F.regexp_extract(F.trim(url), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.nullif(F.rtrim(F.lower(host), F.lit(".")), F.lit(""))


def parent_domains(host: Column) -> Column:
    """A host and all domains it lies in: a.b.c, b.c, c."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)),
                       lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def month_of(time: Column) -> Column:
    return F.year(time) * 12 + F.month(time)


def validity_intervals(changes: DataFrame) -> DataFrame:
    """domain, category, month, valid_from and valid_to (exclusive) from dated list entries.

    ``changes`` has domain, category, dated (timestamp) and listed (true when added, false when
    removed); of changes at one moment, a removal counts.  An interval is cut at month ends, and
    the last month of the table stays open.  So a domain's changes are put in order month by
    month, and only its state at each month's end is carried on.
    """
    clean = changes.filter("domain is not null and dated is not null and listed is not null").select(
        F.rtrim(F.lower("domain"), F.lit(".")).alias("domain"), "category", "dated", "listed")
    clean = clean.groupBy("domain", "category", "dated").agg(F.min("listed").alias("listed")).withColumn("month", month_of(F.col("dated")))
    key = ["domain", "category"]
    ends = clean.groupBy(*key, "month").agg(F.min("dated").alias("first"), F.max_by("listed", "dated").alias("listed"))
    last = clean.agg(F.max("month")).scalar()
    following = F.lead("month").over(Window.partitionBy(*key).orderBy("month"))
    carried = ends.withColumn("next", F.coalesce(following, last + 1)).filter("listed").select(
        *key, F.explode(F.sequence(F.col("month") + 1, F.greatest("next", F.col("month") + 1))).alias("month"), "next").filter(
        (F.col("month") <= F.col("next")))
    start = F.make_timestamp(F.floor((F.col("month") - 1) / 12).cast("int"), ((F.col("month") - 1) % 12 + 1).cast("int"),
                             F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    # What was listed when the month began counts as a change at its first moment.
    begun = carried.select(*key, start.alias("dated"), F.lit(True).alias("listed"), "month")
    both = begun.unionByName(clean).groupBy(*key, "month", "dated").agg(F.min("listed").alias("listed"))
    until = F.lead("dated").over(Window.partitionBy(*key, "month").orderBy("dated"))
    return both.withColumn("valid_to", until).filter("listed").select(*key, "month", F.col("dated").alias("valid_from"), "valid_to")


def filter_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Judge each capture by the list entries that were valid when it was fetched.

    ``captures`` has page_id, url and fetched_at.  Returns page_id, url, fetched_at, host,
    categories (of all valid entries for the host or a domain it lies in, sorted) and allowed
    (none).  Equal captures give one row.  A capture without a host or a time matches nothing and
    is allowed.  After the last month of the list, its state then goes on.
    """
    intervals = validity_intervals(changes)
    last = intervals.agg(F.max("month")).scalar()
    pages = captures.select("page_id", "url", "fetched_at").withColumn("host", url_host(F.col("url")))
    keyed = pages.select("*", F.explode_outer(parent_domains(F.col("host"))).alias("domain"),
                         F.least(month_of(F.col("fetched_at")), last).alias("month"))
    valid = (F.col("valid_from") <= F.col("fetched_at")) & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    matched = keyed.join(intervals.withColumnsRenamed({"domain": "d", "month": "m"}),
                         (F.col("domain") == F.col("d")) & (F.col("month") == F.col("m")) & valid, "left")
    judged = matched.groupBy("page_id", "url", "fetched_at", "host").agg(
        F.array_sort(F.collect_set(F.when(F.col("d").isNotNull(), F.coalesce("category", F.lit(""))))).alias("categories"))
    return judged.withColumn("allowed", F.size("categories") == 0)
