"""Plan checks for every table job: no Python evaluation in the plan, no
exchange of input rows into a single partition (an analytic window or
aggregate without a key, which would put all rows in one task), and scans
that read only the needed columns."""

import os
import re

import pytest
from pyspark.sql import functions as F

from datasets import data_dir
from rivulet.operators.telemetry import PORT_COUNTERS
from rivulet.plans import archive
from test_queries import CASES


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _single_partition_inputs(plan: str) -> list[str]:
    lines = plan.splitlines()
    return [lines[i + 1] for i, line in enumerate(lines) if "Exchange SinglePartition" in line]


@pytest.mark.parametrize("job", [c[0] for c in CASES], ids=[c[0].__name__ for c in CASES])
def test_plan_shape(spark, job):
    plan = _plan(job(spark, os.path.join(data_dir(), "sf0.001")))
    assert not re.search(r"EvalPython|InPandas|PythonUDF|MapInArrow", plan), plan
    # A window or aggregate without keys would gather every row into one task.
    # The only single-partition step allowed is the prefix over per-block
    # summaries of a scan without a key: one row per block, not per input row.
    for child in _single_partition_inputs(plan):
        assert re.search(r"__scan\d_block", child) and re.search(r"__scan\d_c\d", child), plan


def test_scans_prune_columns(spark):
    from rivulet.plans import devices, telemetry

    plan = _plan(devices.device_cell_lookup(spark, os.path.join(data_dir(), "sf0.001")))
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint,key:binary>" in plan
    assert "PushedFilters: [IsNotNull(family), IsNotNull(qualifier), EqualTo(family,f)" in plan
    plan = _plan(telemetry.device_message_rate_windows(spark, os.path.join(data_dir(), "sf0.001")))
    assert "ReadSchema: struct<topic:string,key:binary,value:binary,ts:timestamp>" in plan


def test_click_lines_are_checked_once(spark):
    from rivulet.plans import clicks

    job = clicks.ad_click_province_windows(spark, os.path.join(data_dir(), "sf0.001"))
    plan = job._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") == 3 and plan.count("split(") == 1, plan


def test_port_percentiles_send_no_table_to_all_tasks(spark, tmp_path):
    # Records made up for this test.
    counters = ", ".join(f'"{c}": %d' for c in PORT_COUNTERS)
    values = ['{"msg_type": "5", "nfid": "n", "timetick": 1772409972282, "data": [{"port": "p", ' + counters % ((i << 18,) * len(PORT_COUNTERS)) + "}]}" for i in range(1, 41)]
    rows = spark.createDataFrame([(i, "nf-port-stats", 0, i, b"k", v.encode()) for i, v in enumerate(values)],
                                 "archive_id long, topic string, partition int, offset long, key binary, value binary")
    rows = rows.withColumn("ts", F.timestamp_seconds(F.lit(1772409973)))
    rows.write.parquet(str(tmp_path / "port_archive.parquet"))
    rows.limit(0).write.parquet(str(tmp_path / "topic_records.parquet"))
    job = archive.port_monthly_p95_rates(spark, str(tmp_path))
    assert [tuple(r) for r in job.collect()] == [("202603", "n", "p", 40, 38 << 18, 38 << 18, 40 << 18, 40 << 18)]
    assert "BroadcastHashJoin" not in _plan(job)
