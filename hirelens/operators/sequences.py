"""Ordered scans within a key that stay balanced when one key is huge.

A window ``PARTITION BY key ORDER BY t`` sends every row of a key to one task.
When one posting holds a large share of all versions, that task holds it all.
``scan_by_key`` computes the same three per-row facts without that bottleneck:

* ``prev_rows``  rows of the same key before this row,
* ``prev_max``   the largest ``value`` among them (nulls skipped),
* ``next_order`` the ``order`` value of the key's next row.

The rows are range-partitioned on (key, order), which splits a hot key into
consecutive slices across tasks.  Each slice is scanned locally with a window
over (slice, key), whose groups are at most one slice long; a small table
with one summary row per (slice, key) then carries counts and maxima forward
and the next slice's first order value backward.  ``order`` must be unique
within a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def scan_by_key(df: DataFrame, key: str, order: str, value: str | None = None,
                partitions: int | None = None) -> DataFrame:
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    val = F.col(value) if value else F.lit(None).cast("long")
    # The slice ids are fixed by one reliable checkpoint: both uses below must
    # see the same slicing, and the checkpoint also cuts the lineage.
    from hirelens.session import checkpoint_root

    checkpoint_root(spark)
    ranged = (df.withColumn("_val", val).repartitionByRange(n, F.col(key), F.col(order))
              .withColumn("_slice", F.spark_partition_id())).checkpoint()

    before = Window.partitionBy("_slice", key).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = (ranged
             .withColumn("_lrows", F.count(F.lit(1)).over(before))
             .withColumn("_lmax", F.max("_val").over(before))
             .withColumn("_lnext", F.lead(order).over(Window.partitionBy("_slice", key).orderBy(order))))

    summary = ranged.groupBy("_slice", key).agg(
        F.count(F.lit(1)).alias("_srows"), F.max("_val").alias("_smax"), F.min(order).alias("_sfirst"))
    earlier = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy(key).orderBy("_slice").rowsBetween(1, Window.unboundedFollowing)
    carry = summary.select(
        "_slice", key,
        F.coalesce(F.sum("_srows").over(earlier), F.lit(0)).alias("_crows"),
        F.max("_smax").over(earlier).alias("_cmax"),
        F.min("_sfirst").over(later).alias("_cnext"))

    out = local.join(carry, ["_slice", key])
    return (out.withColumn("prev_rows", (F.col("_lrows") + F.col("_crows")).cast("long"))
            .withColumn("prev_max", F.greatest("_lmax", "_cmax"))
            .withColumn("next_order", F.coalesce("_lnext", "_cnext"))
            .drop("_val", "_slice", "_lrows", "_lmax", "_lnext", "_crows", "_cmax", "_cnext"))
