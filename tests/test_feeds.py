"""Feed jobs as streams that stop halfway give what one pass over the whole
table gives."""

import json
import os
import time
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from datasets import data_dir
from oracle import diff, duckdb_over
from rivulet.plans import readings, staff
from rivulet.streaming import feeds, keyed
from rivulet.streaming.delivery import start_outputs

CASES = [
    (feeds.stream_province_click_bursts, feeds.STREAM_PROVINCE_CLICK_BURSTS_SQL),
    (feeds.stream_reading_running_excess, readings.READING_RUNNING_EXCESS_SQL),
    (feeds.employee_directory_stream_load, feeds.EMPLOYEE_DIRECTORY_SQL),
    (feeds.stream_first_rewards, feeds.STREAM_FIRST_REWARDS_SQL),
    (feeds.feed_outputs_delivery, feeds.FEED_OUTPUTS_DELIVERY_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_matches_reference_sql(spark, job, sql, dataset, tmp_path):
    base = os.path.join(data_dir(), dataset)
    problems = diff(job(spark, base), duckdb_over(base), sql, scratch=str(tmp_path / "result"))
    assert not problems, "\n".join(problems)


def test_reading_jumps_across_a_stop(spark, tmp_path):
    base = os.path.join(data_dir(), "sf0.001")
    got = feeds.reading_jump_stream_resume(spark, base)
    problems = diff(got.drop("run"), duckdb_over(base), readings.READING_JUMP_ALERTS_SQL, scratch=str(tmp_path / "result"))
    assert not problems, "\n".join(problems)
    runs = [r["run"] for r in got.orderBy("line_id").collect()]
    assert set(runs) == {1, 2} and runs == sorted(runs)


class Landing:
    """A folder to which rows are added one batch at a time."""

    def __init__(self, spark, folder, schema):
        self.spark, self.folder, self.schema = spark, str(folder), schema
        os.makedirs(self.folder)
        self.own = keyed.stateful_session(spark)
        self.stream = self.own.readStream.schema(schema).parquet(self.folder)

    def add(self, rows):
        self.spark.createDataFrame(rows, self.schema).coalesce(1).write.mode("append").parquet(self.folder)


def test_older_writes_never_win_and_puts_come_in_pairs(spark, tmp_path):
    log = str(tmp_path / "puts")

    class Client:
        def put(self, table, cells):
            with open(log, "a") as f:
                f.write(json.dumps([table, cells]) + "\n")

    # made-up sale lines; the second batch holds older writes than the first
    landing = Landing(spark, tmp_path / "in", "line_id long, arrived_at timestamp, line string")
    at = spark.sql("SELECT timestamp'2026-03-02 00:00:09' a, timestamp'2026-03-02 00:00:05' b").first()
    cells = feeds.directory_outputs(landing.stream)["cells"]
    checkpoint = str(tmp_path / "checkpoint")
    for batch in ([(5, at.a, "e1 ann ops 3"), (6, at.a, "e2 bob ops")], [(4, at.a, "e1 old old 1"), (9, at.b, "e2 old old 1"), (7, at.a, "e3 eve dev x")]):
        landing.add(batch)
        query = feeds.start_directory_puts(cells, "staff", checkpoint, Client)
        query.processAllAvailable()
        query.stop()
    puts = [json.loads(line) for line in open(log)]
    assert all(table == "staff" and 1 <= len(put) <= 2 for table, put in puts)
    assert sorted(c[0] + c[2] + c[3] for _, put in puts for c in put) == sorted(["e1nameann", "e1departmentops", "e2namebob", "e2departmentops", "e3nameeve", "e3departmentdev"])


def test_totals_by_member_equal_the_table_job(spark, tmp_path):
    lines = spark.read.parquet(os.path.join(data_dir(), "sf0.001", "staff_lines.parquet"))
    landing = Landing(spark, tmp_path / "in", lines.schema)
    totals = keyed.member_totals(staff.integer_salaries(landing.stream), "department", "name", "salary", ["line_id"])
    middle = lines.agg(F.percentile_approx("line_id", 0.5)).first()[0]
    for part in (lines.where(F.col("line_id") <= middle), lines.where(F.col("line_id") > middle)):
        part.coalesce(1).write.mode("append").parquet(landing.folder)
        query = start_outputs({"totals": totals}, str(tmp_path / "out"))["totals"]
        query.processAllAvailable()
        query.stop()
    got = spark.read.parquet(str(tmp_path / "out" / "totals")).select("line_id", "department", "totals")
    want = staff.department_name_salary_maps(spark, os.path.join(data_dir(), "sf0.001"))
    assert got.count() == want.count()
    assert {r["line_id"]: r["totals"] for r in got.collect()} == {r["line_id"]: r["totals"] for r in want.collect()}


def test_idle_counts_expire(spark, tmp_path):
    landing = Landing(spark, tmp_path / "in", "i long, word string")
    # Without it, a stream with processing time never runs out of batches.
    landing.own.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", "false")
    counts = keyed.expiring_counts(landing.stream, "word", ["i"], 4)
    for pause, rows in ((0, [(1, "a"), (2, "a"), (3, "b")]), (6, [(4, "a"), (5, "b"), (6, "b")])):
        time.sleep(pause)
        landing.add(rows)
        query = start_outputs({"counts": counts}, str(tmp_path / "out"))["counts"]
        query.processAllAvailable()
        query.stop()
    got = {r["i"]: r["count"] for r in spark.read.parquet(str(tmp_path / "out" / "counts")).collect()}
    assert got == {1: 1, 2: 2, 3: 1, 4: 1, 5: 1, 6: 2}


def test_groups_of_rows_do_not_depend_on_batches(spark, tmp_path):
    landing = Landing(spark, tmp_path / "in", "i long, k string, v long")
    rows = [(i, None if i % 5 == 0 else "k", i * i) for i in range(1, 24)]
    query = start_outputs({"groups": keyed.recent_rows(landing.stream, "k", ["v"], ["i"], 4, 4)}, str(tmp_path / "out"))["groups"]
    try:
        for a, b in ((0, 1), (1, 7), (7, 8), (8, 23)):
            landing.add(rows[a:b])
            query.processAllAvailable()
    finally:
        query.stop()
    got = {r["i"]: r["recent_v"] for r in spark.read.parquet(str(tmp_path / "out" / "groups")).collect()}
    want = {}
    for key in ("k", None):
        mine = [r for r in rows if r[1] == key]
        want |= {mine[e - 1][0]: [r[2] for r in mine[e - 4 : e]] for e in range(4, len(mine) + 1, 4)}
    assert got == want


class Variables:
    """State variables of one key, in memory, with a count of the entries that
    are read or written."""

    def __init__(self):
        self.held, self.exchanges = {}, 0

    def exists(self):
        return bool(self.held)

    def get(self):
        self.exchanges += len(self.held)
        return iter(self.held.values())

    def put(self, entries):
        self.exchanges += len(entries)
        self.held = dict(enumerate(entries))

    def clear(self):
        self.held = {}

    def update(self, value):
        pass

    def containsKey(self, key):
        self.exchanges += 1
        return key in self.held

    def updateValue(self, key, value):
        self.held[key] = value


@pytest.mark.parametrize("count", [0, 1, keyed.ENTRY_ROWS, 2 * keyed.ENTRY_ROWS + 1])
def test_waiting_rows_share_entries_of_the_state(count):
    state, rows = Variables(), [(i, -i, None if i % 3 else str(i)) for i in range(count)]
    keyed.keep_rows(state, rows)
    assert keyed.kept_rows(state) == rows
    assert state.exchanges == 2 * -(-count // keyed.ENTRY_ROWS)
    keyed.keep_rows(state, [])
    assert keyed.kept_rows(state) == []


def test_state_is_asked_once_for_a_rule_that_many_rows_exceed():
    earning = keyed._Earning("sale", "limit", "rule", ["i"])
    earning.total, earning.earned = Variables(), (state := Variables())
    limits = [None, 2, 2, 2, 3, 3, 2, None, 100]
    rules = [None, "a", "a", "a", "b", "b", "a", None, "c"]
    rows = pd.DataFrame({"i": range(9), "sale": [Decimal(1)] * 9, "limit": pd.Series(limits, dtype=object), "rule": rules})
    assert [list(f["first"]) for f in earning.handleInputRows(("ann",), iter([rows]), None)] == [[i in (2, 4) for i in range(9)]]
    assert [list(f["first"]) for f in earning.handleInputRows(("ann",), iter([rows.assign(sale=Decimal(5))]), None)] == [[False] * 9]
    assert state.exchanges == 4
