"""Comparing the rows of groups pair by pair, with no task holding a large
group."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sides of a row: it meets the rows of the other side, or all rows (BOTH).
LEFT, RIGHT, BOTH = 0, 1, 2


def tiled(rows: DataFrame, member: str, tile: int) -> DataFrame:
    """``rows`` (with a bigint ``key``, stored) plus a column ``side``.

    A group of more than ``tile`` rows is cut into tiles by a hash of
    ``member``, and every pair of tiles becomes a group of its own, where the
    rows of one tile are on the left and those of the other on the right.  So
    every pair of rows of a group still meets exactly once.
    """
    large = rows.groupBy("key").count().where(F.col("count") > tile).select("key", F.ceil(F.col("count") / tile).cast("int").alias("_tiles"))
    own = F.pmod(F.xxhash64(member, F.lit("tile")), F.col("_tiles")).cast("int")
    cut = rows.join(large, "key").withColumn("_own", own).withColumn("_with", F.explode(F.sequence(F.lit(0), F.col("_tiles") - 1)))
    side = F.when(F.col("_own") == F.col("_with"), BOTH).when(F.col("_own") < F.col("_with"), LEFT).otherwise(RIGHT)
    cut = cut.withColumns({"key": F.xxhash64("key", F.least("_own", "_with"), F.greatest("_own", "_with")), "side": side}).select(*rows.columns, "side")
    return rows.join(large, "key", "left_anti").withColumn("side", F.lit(BOTH)).select(*rows.columns, "side").union(cut)


def by_whole_groups(rows: DataFrame, work: Callable[[pa.Table], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply ``work`` to tables of whole groups, sorted by ``key``: each call
    gets all rows of the keys it sees."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            key = batch["key"].to_numpy()
            if not len(key):
                continue
            last = int(np.searchsorted(key, key[-1]))
            if held and (last or held[-1]["key"][-1].as_py() != key[0]):
                before = pa.Table.from_batches([*held, batch.slice(0, last)])
                held = []
                yield work(before)
            elif last:
                yield work(pa.Table.from_batches([batch.slice(0, last)]))
            held.append(batch.slice(last))
        if held:
            yield work(pa.Table.from_batches(held))

    return rows.repartition("key").sortWithinPartitions("key").mapInArrow(run, schema)
