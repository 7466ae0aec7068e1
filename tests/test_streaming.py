"""Streams agree with the table jobs, and resume from their checkpoints
without counting a line twice."""

import os

import pytest
from pyspark.sql import functions as F

from datasets import data_dir
from oracle import spark_rows
from rivulet.plans import  words


def _landing(spark, base, name, folder, chunks, key="line_id"):
    """Write a table into ``chunks`` files in key order, one after another,
    as an upstream feed would land them."""
    df = spark.read.parquet(os.path.join(base, f"{name}.parquet"))
    lo, hi = df.agg(F.min(key), F.max(key)).first()
    step = (hi - lo) // chunks + 1
    paths = []
    for i in range(chunks):
        part = df.where((F.col(key) >= lo + i * step) & (F.col(key) < lo + (i + 1) * step))
        p = os.path.join(folder, f"chunk-{i:03d}")
        part.coalesce(1).write.parquet(p)
        paths.append(p)
    return df.schema, paths


def _stream(spark, schema, landing):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", "true").parquet(landing)


def _same(a, b):
    assert spark_rows(a) == spark_rows(b)


@pytest.fixture
def base():
    return os.path.join(data_dir(), "sf0.001")


def test_rule_streams_match_tables(spark, base, tmp_path):
    from rivulet.plans import sales as sales_plan
    from rivulet.streaming.rules import judge_sales_batch, match_keywords_batch, sales_with_totals_stream

    schema, _ = _landing(spark, base, "sale_feed", str(tmp_path / "sales"), 3)
    totals = sales_with_totals_stream(_stream(spark, schema, str(tmp_path / "sales")))
    out = str(tmp_path / "judged")
    q = (totals.writeStream.foreachBatch(judge_sales_batch(spark, os.path.join(base, "threshold_rules.parquet"), out))
         .option("checkpointLocation", str(tmp_path / "ck1")).trigger(availableNow=True).start())
    q.awaitTermination(300)
    got = spark.read.parquet(out).drop("batch_id")
    _same(got, sales_plan.sales_threshold_rewards(spark, base))

    schema, _ = _landing(spark, base, "text_lines", str(tmp_path / "text"), 3)
    out = str(tmp_path / "matched")
    q = (_stream(spark, schema, str(tmp_path / "text")).writeStream
         .foreachBatch(match_keywords_batch(spark, os.path.join(base, "keyword_rules.parquet"), out))
         .option("checkpointLocation", str(tmp_path / "ck2")).trigger(availableNow=True).start())
    q.awaitTermination(300)
    _same(spark.read.parquet(out).drop("batch_id"), words.keyword_rule_matches(spark, base))
