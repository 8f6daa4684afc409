"""Frequency tables, top-k, shares, period change, histograms and slicers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.operators.aggregates import attach_one_row, count_distinct_with_null


def group_counts(df: DataFrame, keys: Sequence[str], name: str = "postings",
                 drop_null: bool = False) -> DataFrame:
    """Rows per group; a null key is a group of its own unless ``drop_null``."""
    if drop_null:
        for k in keys:
            df = df.filter(F.col(k).isNotNull())
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows in ``order`` (planned as a take-ordered, no full sort)."""
    return df.orderBy(*order).limit(k)


def value_counts(df: DataFrame, key: str, name: str = "postings") -> DataFrame:
    """Frequency table without the null group, largest first, ties by key."""
    return group_counts(df, [key], name, drop_null=True).orderBy(F.desc(name), F.asc(key))


def share_pct(part: Column, total: Column, digits: int = 1) -> Column:
    """``100 * part / total`` rounded; null when the total is 0."""
    return F.round(F.lit(100.0) * part / F.nullif(total, F.lit(0)), digits)


def with_share_of_total(df: DataFrame, count_col: str, name: str = "pct", digits: int = 1) -> DataFrame:
    """Add each group's share of the column total.

    The total is a scalar subquery over the same (already aggregated) frame.
    """
    total = df.agg(F.sum(count_col)).scalar()
    return df.withColumn(name, share_pct(F.col(count_col), total, digits))


def with_period_change(df: DataFrame, period: str, value: str, by: Sequence[str] = (),
                       prior: str = "prior_month", change: str = "mom_pct") -> DataFrame:
    """Previous present period's value and the change in percent.

    Gaps are skipped: the prior value is the nearest earlier period that has a
    row.  The input holds one row per (by, period), i.e. it is aggregated.
    """
    w = Window.partitionBy(*by).orderBy(period)
    out = df.withColumn(prior, F.lag(value).over(w))
    pct = F.lit(100.0) * (F.col(value) - F.col(prior)) / F.nullif(F.col(prior), F.lit(0))
    return out.withColumn(change, F.round(pct, 1))


def dense_rank_desc(df: DataFrame, value: str, name: str) -> DataFrame:
    """Add the dense rank of ``value``, largest first; nulls share the rank after all others.

    A window without partition keys would pull every row into one task, so the
    rank is built from the distinct values instead: they are range-partitioned
    in descending order, numbered inside each partition, and shifted by the
    number of values in the partitions before it.  The offsets table has one
    row per partition, so its broadcast is bounded by the partition count, not
    by the data.  The ranks are then joined back on the value.

    The rows are checkpointed first: a mean that is worked out twice can differ
    in its last bits, and would then miss its own rank.
    """
    from hirelens.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    df = df.checkpoint()
    values = df.select(F.col(value).alias("_v")).filter(F.col("_v").isNotNull()).distinct()
    # The task ids are fixed by one reliable checkpoint: both uses below must see
    # the same ranges, and the checkpoint also cuts the lineage.
    parts = values.repartitionByRange(F.desc("_v")).withColumn("_p", F.spark_partition_id()).checkpoint()
    local = parts.withColumn("_i", F.row_number().over(Window.partitionBy("_p").orderBy(F.desc("_v"))))
    sizes = local.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_p", (F.sum("_n").over(Window.orderBy("_p")) - F.col("_n")).alias("_o"))
    ranks = (local.join(F.broadcast(offsets), "_p")
             .select("_v", (F.col("_o") + F.col("_i")).alias(name)))
    null_rank = values.agg(F.count(F.lit(1)) + 1).scalar()
    out = df.join(ranks, df[value].eqNullSafe(ranks["_v"]), "left").drop("_v")
    return out.withColumn(name, F.coalesce(F.col(name), null_rank).cast("int"))


def distinct_counts(df: DataFrame, keys: Sequence[str], counted: str = "posting_key",
                    name: str = "postings") -> DataFrame:
    """Distinct ``counted`` values per group, null counting as one value."""
    return df.groupBy(*keys).agg(count_distinct_with_null(counted).alias(name))


def histogram(df: DataFrame, value: str, bins: int = 30, lower: float | None = None,
              upper: float | None = None) -> DataFrame:
    """Equal-width histogram over the data range, empty bins included.

    Values outside ``[lower, upper]`` are left out; the range is the min and max
    of the remaining values (widened by 0.5 on each side when they are equal);
    the last bin is closed.  Two passes: a global min/max, then a count per bin;
    the bin ids come from ``sequence`` so empty bins appear without a join to
    a driver-made list.
    """
    v = F.col(value)
    vals = df.select(v.alias("v")).filter(v.isNotNull())
    if lower is not None:
        vals = vals.filter(F.col("v") >= lower)
    if upper is not None:
        vals = vals.filter(F.col("v") <= upper)
    rng = vals.agg(F.min("v").alias("lo0"), F.max("v").alias("hi0")).filter(F.col("lo0").isNotNull())
    rng = rng.select(
        F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"),
    )
    width = (F.col("hi") - F.col("lo")) / bins
    bucket = F.least(F.floor((F.col("v") - F.col("lo")) / width).cast("int") + 1, F.lit(bins))
    counts = (attach_one_row(vals, rng)
              .select(bucket.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("postings")))
    frame = rng.select("lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    frame = frame.select(
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * width).alias("bin_start"),
        F.when(F.col("bin") == bins, F.col("hi")).otherwise(F.col("lo") + F.col("bin") * width).alias("bin_end"),
    )
    return (frame.join(counts, "bin", "left")
            .select(F.col("bin").cast("int"), "bin_start", "bin_end",
                    F.coalesce(F.col("postings"), F.lit(0)).cast("long").alias("postings"))
            .orderBy("bin"))


def modes_with_ties(counts: DataFrame, group: Sequence[str], value: str, count_col: str,
                    name: str, sep: str = ", ", null_as: str | None = None) -> DataFrame:
    """Per group, every value with the largest count, joined in code-point order.

    ``counts`` is already aggregated (one row per group and value).  The max
    per group is a window over those rows (a scalar subquery when ``group`` is
    empty), the winners are kept by comparing with it, and their list is
    ordered inside the aggregate.
    """
    if group:
        w = Window.partitionBy(*group)
        top = counts.withColumn("_max", F.max(count_col).over(w)).filter(F.col(count_col) == F.col("_max"))
    else:
        top = counts.filter(F.col(count_col) == counts.agg(F.max(count_col)).scalar())
    v = F.col(value) if null_as is None else F.coalesce(F.col(value), F.lit(null_as))
    return top.groupBy(*group).agg(
        F.array_join(F.array_sort(F.collect_list(v)), sep).alias(name),
        F.max(count_col).alias(count_col),
    )


def apply_slicers(df: DataFrame, slicers: Mapping[str, Sequence] | None) -> DataFrame:
    """Keep rows whose value is in each set slicer; unset slicers keep all rows.

    A null value never matches a set slicer.  These are plain ``isin`` filters,
    so they reach the scan or the first projection.
    """
    for col, values in (slicers or {}).items():
        if values is None:
            continue
        df = df.filter(F.col(col).isin(list(values)))
    return df
