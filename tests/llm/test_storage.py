"""Intermediate tables."""

from __future__ import annotations

import time

from hirelens.llm.storage import DROP_SHUFFLED, stored


def test_what_was_shuffled_for_a_stored_table_leaves_the_disk(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files, setting = disk.getAllFiles().size(), spark.conf.get(DROP_SHUFFLED)
    shuffled = spark.range(1000).repartition(7, "id")
    for k in range(3):
        stored(shuffled, f"numbers-{k}")
    until = time.time() + 20
    while disk.getAllFiles().size() > files + 2 and time.time() < until:  # dropped in the background
        time.sleep(0.1)
    assert disk.getAllFiles().size() <= files + 2
    assert spark.conf.get(DROP_SHUFFLED) == setting
