"""Near-duplicate vectors by cross-polytope hashing.

A vector is rotated at random (sign flips and fast Hadamard transforms) and
hashed to the nearest of the positive and negative axes.  Two such hashes name
a bucket.  Every vector goes to its own bucket and to the next best ones of
several tables, so close vectors meet somewhere.  Pairs that meet are verified
by their cosine in double precision.

Equal vectors are merged before hashing.  Pairs are counted where they meet
first and then only as sums and links, never listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import in_slices, stored, table
from rivulet.llm.components import components, local_links
from rivulet.llm.groups import BOTH, by_whole_groups, tiled

COSINE = 0.9
TABLES = 8
#: Buckets of each table that a vector goes to.
PROBES = 3
#: A bucket of more vectors is compared tile by tile, in several tasks.
TILE = 1024


def _hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of every row; the width is a power of 2."""
    rows, width = x.shape
    step = 1
    while step < width:
        x = x.reshape(rows, -1, 2, step)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2)
        step *= 2
    return x.reshape(rows, width) / np.sqrt(width)


def buckets(x: np.ndarray, tables: int = TABLES, probes: int = PROBES) -> np.ndarray:
    """Bucket numbers of every row of ``x``, with shape (rows, tables, probes).

    Probes are the pairs of axes with the largest sum of coordinates among the
    two best of the first and of the second hash.
    """
    width = 1 << max(1, x.shape[1] - 1).bit_length()
    padded = np.zeros((len(x), width))
    padded[:, : x.shape[1]] = x
    random = np.random.default_rng(x.shape[1])
    found = np.empty((len(x), tables, probes), dtype=np.int64)
    rows = np.arange(len(x))[:, None]
    for t in range(tables):
        best, size = [], []
        for _ in range(2):
            turned = padded
            for _ in range(3):
                turned = _hadamard(turned * random.choice([-1.0, 1.0], width))
            top = np.argpartition(-np.abs(turned), 1, axis=1)[:, :2]
            value = turned[rows, top]
            order = np.argsort(-np.abs(value), axis=1, kind="stable")
            top, value = top[rows, order], value[rows, order]
            best.append(2 * top + (value < 0))
            size.append(np.abs(value))
        pair = best[0][:, :, None] * (2 * width) + best[1][:, None, :]
        total = size[0][:, :, None] + size[1][:, None, :]
        order = np.argsort(-total.reshape(-1, 4), axis=1, kind="stable")[:, :probes]
        found[:, t] = pair.reshape(-1, 4)[rows, order] + t * 4 * width * width
    return found


def _meet(group: pa.Table, cosine: float) -> pa.RecordBatch:
    """Partners that the vectors of each bucket find here first, and links
    that join the same vectors."""
    key, node, number, side = (group[c].to_numpy() for c in ("key", "node", "number", "side"))
    unit = np.stack(group["unit"].to_pylist())
    places = np.stack(group["buckets"].to_pylist()).reshape(len(key), -1, PROBES)
    bucket = group["bucket"].to_numpy()
    partners = np.zeros(len(key), dtype=np.int64)
    left, right = [node[:0]], [node[:0]]
    edges = np.flatnonzero(np.diff(key, prepend=key[0] - 1, append=key[-1] + 1))
    for a, b in zip(edges, edges[1:], strict=False):
        if b - a < 2:
            continue
        i, j = np.nonzero(np.triu(unit[a:b] @ unit[a:b].T >= cosine, 1))
        i, j = i + a, j + a
        met = (side[i] == BOTH) | (side[i] != side[j])
        i, j = i[met], j[met]
        for at in range(0, len(i), 50_000):
            x, y = i[at : at + 50_000], j[at : at + 50_000]
            # The first bucket that both go to is where a pair counts.
            shared = np.where((places[x][:, :, :, None] == places[y][:, :, None, :]).any(axis=3), places[x], np.iinfo(np.int64).max)
            here = shared.reshape(len(x), -1).min(axis=1) == bucket[x]
            np.add.at(partners, x[here], number[y[here]])
            np.add.at(partners, y[here], number[x[here]])
            left.append(node[x[here]])
            right.append(node[y[here]])
    a, b = local_links(np.concatenate(left), np.concatenate(right))
    found = partners > 0
    none = np.zeros(len(a), dtype=np.int64)
    return pa.record_batch({"node": np.concatenate([node[found], a]), "linked": np.concatenate([node[found], b]), "partners": np.concatenate([partners[found], none])})


def near_vectors(vectors: DataFrame, cosine: float = COSINE, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors``.

    ``n_links`` counts the other rows whose cosine is at least ``cosine``,
    ``component_id`` is the smallest id that links lead to, and ``kept`` marks
    the row with that id.  Vectors that are null, empty, zero or hold null or
    non-finite components link with nothing, nor do vectors of different
    lengths.  Repeated rows are rows of their own that link with each other.
    """
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    # Adding 0 makes the two zeros equal.
    rows = rows.withColumn("vector", F.transform("vector", lambda x: x + F.lit(0.0)))
    # A sum of magnitudes above zero and below infinity: NaN is above all.
    size = F.aggregate("vector", F.lit(0.0), lambda s, x: s + F.abs(x))
    sound = F.coalesce((size > 0) & (size < F.lit(float("inf"))), F.lit(False))
    rows = stored(rows.withColumn("vector", F.when(sound, F.col("vector"))), "vectors")
    distinct = rows.where("vector is not null").groupBy("vector").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("number"))
    distinct = stored(distinct.withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            lists = batch["vector"]
            width = np.diff(lists.offsets.to_numpy())
            for n in np.unique(width):
                rows = np.flatnonzero(width == n)
                x = lists.take(pa.array(rows)).flatten().to_numpy().reshape(len(rows), n)
                x = x / np.abs(x).max(axis=1, keepdims=True)
                x = x / np.linalg.norm(x, axis=1, keepdims=True)
                places = buckets(x)
                flat = np.sort(places.reshape(len(rows), -1), axis=1)
                each, again = flat.shape[1], np.repeat(np.arange(len(rows)), flat.shape[1])
                some = batch.take(pa.array(rows[again]))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(flat.reshape(-1) * 65536 + n), pa.array(flat.reshape(-1)), some["node"], some["number"],
                        pa.ListArray.from_arrays(pa.array(np.arange(0, len(again) * n + 1, n, dtype=np.int32)), pa.array(x[again].reshape(-1))),
                        pa.ListArray.from_arrays(pa.array(np.arange(0, len(again) * each + 1, each, dtype=np.int32)), pa.array(places.reshape(len(rows), -1)[again].reshape(-1))),
                    ],
                    names=["key", "bucket", "node", "number", "unit", "buckets"],
                )

    placed = distinct.select("node", "number", "vector").mapInArrow(hashed, "key bigint, bucket bigint, node bigint, number bigint, unit array<double>, buckets array<bigint>")
    met = by_whole_groups(tiled(stored(placed, "vector-buckets"), "node", TILE), lambda g: _meet(g, cosine), "node bigint, linked bigint, partners bigint")
    met = stored(met, "vector-links")
    partners = met.groupBy("node").agg(F.sum("partners").alias("partners"))
    groups = components(met.where("node <> linked").select(F.col("node").alias("a"), F.col("linked").alias("b")))
    named = distinct.join(partners, "node", "left").join(groups, "node", "left").select("vector", "first_id", (F.coalesce("partners", F.lit(0)) + F.col("number") - 1).alias("n_links"), F.coalesce("component", "node").alias("component"))
    first = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(first, "component").select("vector", "n_links", "component_id")
    result = rows.join(named, "vector", "left").select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return result.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings, at a cosine of 0.9 or more."""
    return near_vectors(table(spark, folder, "embeddings"))
