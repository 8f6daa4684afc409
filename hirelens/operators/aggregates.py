"""Aggregate expressions with the null rules the reports need."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_where(cond: Column) -> Column:
    """Rows where ``cond`` is true; a null condition does not count; 0 on no rows."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def count_distinct_with_null(col: Column | str) -> Column:
    """Distinct values with null counted as one value when present."""
    c = F.col(col) if isinstance(col, str) else col
    return F.count_distinct(c) + F.coalesce(F.max(c.isNull().cast("int")), F.lit(0))


def median_by(df: DataFrame, keys: Sequence[str], value: Column | str, name: str = "median") -> DataFrame:
    """Exact median of ``value`` per group of ``keys``: one row per group with a non-null value.

    The middle value, or the mean of the two middle values; nulls are ignored.
    No group and no value map is ever held by one task: rows are first reduced
    to (group, value, count) with a map-side partial aggregate, those triples
    are range-partitioned on (group, value) so a hot group spreads over many
    tasks, each task numbers its values with a running count, and a table with
    one row per (task, group) turns the local counts into global positions.
    Only the (at most two) triples that hold a group's middle positions reach
    the final aggregate.  With no ``keys`` this is the median of all rows.
    """
    k = list(keys)
    v = F.col(value) if isinstance(value, str) else value
    pairs = (df.select(*k, v.cast("double").alias("_v")).filter(F.col("_v").isNotNull())
             .groupBy(*k, "_v").agg(F.count(F.lit(1)).alias("_c")))
    # The task ids are fixed by one reliable checkpoint: both uses below must see
    # the same ranges, and the checkpoint also cuts the lineage.
    from hirelens.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    ranged = (pairs.repartitionByRange(*[F.asc_nulls_first(c) for c in k], F.asc("_v"))
              .withColumn("_p", F.spark_partition_id())).checkpoint()
    local = ranged.withColumn("_cum", F.sum("_c").over(Window.partitionBy("_p", *k).orderBy("_v")))
    spans = ranged.groupBy("_p", *k).agg(F.sum("_c").alias("_n"))
    group = Window.partitionBy(*k)
    offsets = spans.select(
        F.col("_p").alias("_op"), *[F.col(c).alias(f"_ok{i}") for i, c in enumerate(k)],
        (F.sum("_n").over(group.orderBy("_p")) - F.col("_n")).alias("_o"),
        F.sum("_n").over(group).alias("_t"))
    cond = [F.col("_p") == F.col("_op")] + [F.col(c).eqNullSafe(F.col(f"_ok{i}")) for i, c in enumerate(k)]
    placed = local.join(offsets, cond).select(
        *k, "_v", "_t", (F.col("_o") + F.col("_cum") - F.col("_c") + 1).alias("_first"),
        (F.col("_o") + F.col("_cum")).alias("_last"))

    def holds(position: Column) -> Column:
        return (F.col("_first") <= position) & (position <= F.col("_last"))

    lower, upper = F.floor((F.col("_t") + 1) / 2), F.floor(F.col("_t") / 2) + 1
    middle = placed.filter(holds(lower) | holds(upper)).groupBy(*k).agg(
        F.max(F.when(holds(lower), F.col("_v"))).alias("_a"),
        F.max(F.when(holds(upper), F.col("_v"))).alias("_b"))
    return middle.select(*k, (F.col("_a") * 0.5 + F.col("_b") * 0.5).alias(name))


def with_median(agg: DataFrame, rows: DataFrame, keys: Sequence[str], value: Column | str,
                name: str) -> DataFrame:
    """Add to ``agg`` (one row per group of ``keys``) the exact median of ``value`` over ``rows``.

    Groups without a non-null value get null.  Group keys match null-safely, so
    a null group is a group like any other.
    """
    med = median_by(rows, keys, value, name)
    if not keys:
        return attach_one_row(agg, med)
    renamed = med.select(*[F.col(c).alias(f"_mk{i}") for i, c in enumerate(keys)], name)
    cond = [agg[c].eqNullSafe(renamed[f"_mk{i}"]) for i, c in enumerate(keys)]
    return agg.join(renamed, cond, "left").drop(*[f"_mk{i}" for i in range(len(keys))])


def one_row_join(left: DataFrame, right: DataFrame, on: list[str] | None = None) -> DataFrame:
    """Put the columns of two aggregates side by side.

    With ``on`` the aggregates are per group and joined on the group columns;
    without it the right side holds at most one row (a global aggregate or a
    top-1) and is attached as a scalar subquery: no join at all.  A missing
    right row leaves its columns null.
    """
    if on:
        return left.join(right, on=on, how="full")
    return attach_one_row(left, right)


def attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of an at-most-one-row frame to every row of ``df``.

    The frame becomes a scalar subquery (run once, its value inlined into the
    projection), so no join and no broadcast of data is involved.  An empty
    frame gives nulls.
    """
    packed = one_row.select(F.struct(*one_row.columns)).scalar()
    return df.select("*", packed.alias("_row")).select(*df.columns, "_row.*")
