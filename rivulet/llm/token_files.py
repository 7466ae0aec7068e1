"""Token ids of documents in compressed files, in the order of their ids.

A file is a Parquet file with one row per segment of whole documents:

- ``part, nth``: place of the segment; parts hold ascending ranges of ids
- ``before``: ids in earlier segments of the part
- ``documents``: id and number of token ids of each document, in order
- ``ids``: the token ids, see ``token_codec``

Spark's own writer commits the files, so a lost executor leaves no half ones.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import in_slices, table
from rivulet.llm.token_codec import decode, encode
from rivulet.llm.tokens import encoder, tokenizer_file
from rivulet.session import scratch_path

END = 2
#: Ids after which a segment ends; it always ends between two documents.
SEGMENT = 1 << 22


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end: int = END, segment: int = SEGMENT, doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode every text with the ``vocabulary`` file (byte-level), add
    ``end`` to each and write all ids to the new folder ``path``, sorted by
    ``doc_id``.  Null and empty texts are a single end id; repeated ids keep
    all their rows, in any order."""
    kind = docs.schema[doc_id].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, encode_texts = TaskContext.get().partitionId(), encoder(vocabulary, keeps_space=True).encode
        names: list[pa.Array] = []
        parts: list[np.ndarray] = []
        numbers: list[np.ndarray] = []
        nth = before = 0

        def close() -> pa.RecordBatch:
            nonlocal nth, before
            ids, number = np.concatenate(parts), np.concatenate(numbers)
            documents = pa.StructArray.from_arrays([pa.concat_arrays(names), pa.array(number)], names=["doc_id", "n"])
            row = pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([nth], pa.int32()), pa.array([before], pa.int64()), pa.array([len(ids)], pa.int64()), pa.ListArray.from_arrays(pa.array([0, len(number)], pa.int32()), documents), pa.array([encode(ids)], pa.binary())],
                names=["part", "nth", "before", "n", "documents", "ids"],
            )
            nth, before = nth + 1, before + len(ids)
            for held in (names, parts, numbers):
                held.clear()
            return row

        for batch in in_slices(batches, 500):
            ids, number = encode_texts(batch[1], end)
            names.append(batch[0])
            parts.append(ids)
            numbers.append(number)
            if sum(map(len, parts)) >= segment:
                yield close()
        if parts:
            yield close()

    ordered = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    number = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = ordered.repartitionByRange(number, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, f"part int, nth int, before bigint, n bigint, documents array<struct<doc_id: {kind}, n: bigint>>, ids binary").write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document in the
    files: ids of all documents before it, its own number of ids, and the
    CRC-32 of those as little-endian 32-bit integers, from the decoded ids."""
    files = spark.read.parquet(path)
    total, first = 0, {}
    for r in files.groupBy("part").agg(F.sum("n").alias("n")).orderBy("part").collect():  # one row per part
        first[r["part"]] = total
        total += r["n"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 1):
            ids, documents = decode(batch["ids"][0].as_py()).astype("<u4", copy=False), batch["documents"].flatten()
            number = documents.field("n").to_numpy()
            start = np.cumsum(number) - number
            sums = [zlib.crc32(ids[a : a + n]) for a, n in zip(start.tolist(), number.tolist(), strict=True)]
            start += first[batch["part"][0].as_py()] + batch["before"][0].as_py()
            yield pa.RecordBatch.from_arrays([documents.field("doc_id"), pa.array(start), pa.array(number), pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    kind = files.schema["documents"].dataType.elementType["doc_id"].dataType.simpleString()
    return files.select("part", "before", "documents", "ids").mapInArrow(run, f"doc_id {kind}, start bigint, n_tokens bigint, ids_crc32 bigint")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to new files in the shared folder
    and list what the files hold."""
    path = scratch_path(spark, "token-files")
    write_token_files(table(spark, folder, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return read_token_files(spark, path)
