"""Landing CSV files continuously as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelens.plans.landing import committed_raw, land_files, landing_root
from hirelens.schema import LANDED_COLUMNS
from hirelens.streaming.feeds import read_stream, run_available


def stream_land_csv_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land newly arrived CSV files at every trigger; return every landed record.

    Each micro-batch goes through the batch landing (archive check, parse,
    quarantine, append, commit), so a file name already in the archive is
    never landed again, and the checkpoint records which drop files the
    stream has consumed.
    """
    root = landing_root(spark, source_dir, area="stream_landing")

    def write(batch: DataFrame, epoch: int) -> None:
        land_files(spark, batch, root)

    drop = read_stream(spark, source_dir, "csv_drop")
    run_available(drop.writeStream.foreachBatch(write), f"{root}/checkpoint")
    return committed_raw(spark, root).select(*LANDED_COLUMNS)
