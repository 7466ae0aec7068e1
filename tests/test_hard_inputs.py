"""Single odd inputs that must neither stop a job nor change its other rows."""

from pyspark.sql import functions as F

from rivulet.functions.text import is_int_text, is_one_json, java_split
from rivulet.functions.time import tick_state, tick_to_time
from rivulet.operators.alerts import window_jumps
from rivulet.operators.parsing import label_outputs
from rivulet.operators.running import running_mean
from rivulet.operators.telemetry import classify
from rivulet.plans.clicks import parse_clicks
from rivulet.plans.readings import (
    late_reading_flags,
    reading_count_window_sums,
    reading_running_excess,
    reading_sliding_count_window_sums,
    reading_window_jump_alerts,
    reading_window_sequences,
)
from rivulet.plans.rejects import feed_reject_ledger
from rivulet.plans.sales import sales_threshold_rewards
from rivulet.plans.staff import department_name_salary_maps, department_recent_names, department_running_mean_salary
from rivulet.sinks.files import write_monthly_table
from rivulet.sinks.kv import put_cells
from rivulet.sources.broker import decode_json_records


def _values(spark, texts, column):
    return [r[0] for r in spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").orderBy("i").select(column).collect()]


def test_only_a_whole_text_is_json(spark):
    texts = ['{"a":1}', ' {"a":[1,2]} ', '{"a":1} trailing', '{"a":1}{"b":2}', '{"a":1},{"b":2}', "", None, "7", "{'a':1}", '{"a":NaN}']
    assert _values(spark, texts, is_one_json(F.col("t"))) == [True, True, False, False, False, False, False, True, False, False]
    closed = ['{"a":1}]', '{"a":1}],[', '{"a":1}],"x"', "1,", ",1", '1,"', "]", '"a', "[1]", '"a,b]"', "null"]
    assert _values(spark, closed, is_one_json(F.col("t"))) == [False] * 8 + [True] * 3


def test_a_line_break_is_no_end_of_text(spark):
    assert _values(spark, ["12", "12\r", "12\n"], is_int_text(F.col("t"))) == [True, False, False]
    assert _values(spark, ["a,b,,", "a,b,,\r"], java_split(F.col("t"), ",")) == [["a", "b"], ["a", "b", "", "\r"]]


def test_ticks_outside_the_calendar_are_bad(spark):
    texts = ["1772000000000", "1772000000000000000", "\t1772000000000 "]
    assert _values(spark, texts, tick_state(F.col("t"), trim=True)) == ["ok", "bad", "ok"]
    assert [v is None for v in _values(spark, texts, tick_to_time(F.col("t"), trim=True))] == [False, True, False]


def test_a_click_time_in_microseconds_is_a_bad_number(spark):
    lines = spark.createDataFrame([(1, "1,2,north,a,1772000000"), (2, "1,2,north,a,1772000000000000")], "line_id long, line string")
    assert [r["status"] for r in parse_clicks(lines).orderBy("line_id").collect()] == ["ok", "bad_number"]


def test_differences_beyond_64_bits_alert(spark):
    rows = spark.createDataFrame([(1, "u", -(2**63)), (2, "u", 2**63 - 1), (3, "u", 2**63 - 1)], "i long, k string, v long")
    found = window_jumps(rows, ["k"], "v", "i", ["i"], 60, 10)
    assert [r["i"] for r in found.collect()] == [2]


def test_running_mean_is_the_exact_quotient(spark):
    rows = spark.createDataFrame([(1, "a", 12000), (2, "a", 12314), (3, "a", 12314)], "i long, k string, v int")
    rows = rows.withColumn("v", F.col("v").cast("decimal(38,10)"))
    got = running_mean(rows, ["k"], "v", ["i"], F.lit(0)).orderBy("i").collect()
    assert [r["mean"] for r in got] == [12000.0, 12157.0, 36628 / 3]


def test_records_with_more_than_one_document_are_bad(spark):
    good = '{"msg_type":"m","nfid":"n","type":"5","timetick":"1","data":[]}'
    rows = [(i, v.encode()) for i, v in enumerate([good, good + " x", good.replace('"', "'")])]
    records = spark.createDataFrame(rows, "offset long, value binary").selectExpr("'nf-port-stats' topic", "0 partition", "offset", "cast(null as binary) key", "value", "timestamp'2026-03-02' ts")
    assert [r["status"] for r in classify(records).orderBy("offset").collect()] == ["empty_data", "bad_json", "bad_json"]
    assert [r["parsed"] for r in decode_json_records(records).orderBy("offset").collect()][:2] == [True, False]


def test_a_null_is_an_empty_field_of_a_labelled_line(spark):
    frame = spark.createDataFrame([(1, None, "x")], "a int, b string, c string")
    assert label_outputs({"out": frame}).first()["line"] == "1,,x"


def test_files_of_a_monthly_table_are_in_time_order(spark, tmp_path):
    rows = spark.range(400).select((F.lit(1767225600) + F.pmod(F.col("id") * 7919, F.lit(400)) * 20000).alias("s")).select(F.timestamp_seconds("s").alias("time"))
    write_monthly_table(rows, str(tmp_path / "t"), "time", partitions=2)
    for file in (tmp_path / "t").rglob("*.parquet"):
        times = [r[0] for r in spark.read.parquet(str(file)).collect()]
        assert times == sorted(times)


def test_cell_writes_carry_their_time(spark):
    class Cells:
        def put(self, table, cells):
            assert all(len(c) == 5 and c[3:] == ("new", 2) for c in cells)

    rows = spark.createDataFrame([("r", "f", "q", "old", 1), ("r", "f", "q", "new", 2)], "r string, f string, q string, v string, ts int")
    put_cells(rows, "t", "r", "f", "q", "v", ["ts"], lambda: Cells(), ts="ts")


def _table(spark, folder, name, lines):
    spark.createDataFrame(lines, "line_id long, line string").write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_wide_gaps_between_line_ids_cost_nothing(spark, tmp_path):
    far = 2 * 10**12
    base = _table(spark, tmp_path, "staff_lines", [(1, "ops ann 5"), (far, "ops bob 6"), (2 * far, "ops ann 7"), (3 * far, "dev ann 1")])
    names = {r["line_id"]: r["names"] for r in department_recent_names(spark, base).collect()}
    assert names == {1: ["ann"], far: ["bob", "ann"], 2 * far: ["ann", "bob"], 3 * far: ["ann"]}
    totals = {r["line_id"]: r["totals"] for r in department_name_salary_maps(spark, base).collect()}
    assert totals == {1: {"ann": 5}, far: {"bob": 6}, 2 * far: {"ann": 12, "bob": 6}, 3 * far: {"ann": 1}}


def test_long_salaries_count(spark, tmp_path):
    texts = ["10", "1" + "0" * 30, "0.00000000000025", "-1" + "0" * 30]
    base = _table(spark, tmp_path, "staff_lines", [(i, f"d{i // 3} n {t}") for i, t in enumerate(texts)])
    got = [r["mean_salary"] for r in department_running_mean_salary(spark, base).orderBy("line_id").collect()]
    assert got == [10.0, 5e29, 1e30 / 3, -1e30]


def test_excess_is_worked_off_down_to_zero(spark, tmp_path):
    values = [700, 650, 300, 900, 2**63 - 1, 2**63 - 1]
    base = _table(spark, tmp_path, "reading_lines", [(i, f"u 1772400000 {v}") for i, v in enumerate(values)])
    got = [int(r["excess"]) for r in reading_running_excess(spark, base).orderBy("line_id").collect()]
    assert got == [100, 150, 0, 300, 300 + 2**63 - 601, 300 + 2 * (2**63 - 601)]


def test_readings_with_times_beyond_the_calendar_count(spark, tmp_path):
    far = 1772400000000  # milliseconds where seconds belong
    lines = [f"u {far} 0", f"u {far + 1} {2**63 - 1}", f"u {2**63 - 1} 1", f"u {-(2**63)} 2", "u 1772400000 3"]
    base = _table(spark, tmp_path, "reading_lines", list(enumerate(lines)))
    late = {r["line_id"]: (r["window_start"] is None, r["late"]) for r in late_reading_flags(spark, base).collect()}
    assert late == {0: (True, False), 1: (True, False), 2: (True, False), 3: (True, True), 4: (False, True)}
    lists = [[i["line_id"] for i in r["readings"]] for r in reading_window_sequences(spark, base).collect()]
    assert sorted(lists) == [[0, 1], [2], [3], [4]]
    assert [r["line_id"] for r in reading_window_jump_alerts(spark, base).collect()] == [1]


def test_sums_beyond_64_bits_are_null_and_stop_nothing(spark, tmp_path):
    values = [2**63 - 1, 2**63 - 1, 0, 0, 1, 2, 3, 4]
    base = _table(spark, tmp_path, "reading_lines", [(i, f"u {i} {v}") for i, v in enumerate(values)])
    assert [r["sum_value"] for r in reading_count_window_sums(spark, base).orderBy("window_no").collect()] == [None, 10]
    assert [r["sum_value"] for r in reading_sliding_count_window_sums(spark, base).orderBy("line_id").collect()] == [None, None, 3, 10]


def test_sales_with_more_fields_are_judged_or_reported(spark, tmp_path):
    # made-up sales and rules
    at = "timestamp'2026-03-02 00:00:00'"
    for name, key, lines in (("sale_feed", "line_id", ["e1 ann ops 5 more", "e1 ann ops", "e1 ann ops x y"]), ("threshold_rules", "rule_id", ["ops 3 more", "ops"])):
        spark.createDataFrame(list(enumerate(lines)), f"{key} long, line string").selectExpr(key, f"{at} arrived_at", "line").write.parquet(f"{tmp_path}/{name}.parquet")
    for name in ("ad_click_lines", "reading_lines", "text_lines"):
        _table(spark, tmp_path, name, [(1, None)])
    assert [(r["line_id"], r["status"]) for r in sales_threshold_rewards(spark, str(tmp_path)).collect()] == [(0, "reward")]
    held = {(r["feed"], r["line_id"]): r["reason"] for r in feed_reject_ledger(spark, str(tmp_path)).collect()}
    assert held == {("sales", 1): "too_few_fields", ("sales", 2): "bad_number", ("rules", 1): "too_few_fields"}
