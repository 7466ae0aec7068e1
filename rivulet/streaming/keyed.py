"""Streams that keep state per key, on Spark's own state variables.

Each operator is a processor of ``transformWithStateInPandas``: a value, a
list or a map per key that Spark checkpoints and restores.  Rows of a key are
taken in the order that the caller names, within a batch; a feed has to arrive
in that order from batch to batch.  State variables need the RocksDB state
store, which ``stateful_session`` turns on for the streams of one session.  It
also suits windows: their state lies on disk and not in an executor's heap.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from decimal import Decimal
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.stateful_processor import ListState

from rivulet.session import use_utc

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stateful_session(spark: SparkSession) -> SparkSession:
    """A session of the same application whose streams may hold state
    variables, and more state than fits in memory.  The settings of ``spark``
    itself stay as they are."""
    own = spark.newSession()
    use_utc(own)
    own.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    own.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    own.conf.set("spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage", "true")
    return own


def in_order(rows: Iterator[pd.DataFrame], order: Sequence[str]) -> pd.DataFrame:
    """A key's rows of one batch, sorted."""
    return pd.concat(list(rows), ignore_index=True).sort_values(list(order), kind="stable", ignore_index=True)


class _Jumps(StatefulProcessor):
    """Compares each row with the last one, whose value is the state."""

    def __init__(self, value: str, order: Sequence[str], threshold: int, previous: str) -> None:
        self.value, self.order, self.threshold, self.previous = value, order, threshold, previous

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.last = handle.getValueState("last", "value bigint")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = in_order(rows, self.order)
        values = batch[self.value].to_numpy("int64")
        first = self.last.get()[0] if self.last.exists() else values[0]
        before = np.concatenate([[np.int64(first)], values[:-1]])
        # Two 64-bit integers lie up to 64 unsigned bits apart.
        apart = np.maximum(values, before).astype("uint64") - np.minimum(values, before).astype("uint64")
        self.last.update((int(values[-1]),))
        batch[self.previous] = before
        yield batch[apart > self.threshold]


def jumps(df: DataFrame, key: str, value: str, order: Sequence[str], threshold: int, previous: str = "previous_value") -> DataFrame:
    """The rows of a stream whose integer ``value`` lies more than
    ``threshold`` from that of the key's row before, added as ``previous``."""
    schema = T.StructType([*df.schema.fields, T.StructField(previous, T.LongType())])
    return df.groupBy(key).transformWithStateInPandas(_Jumps(value, order, threshold, previous), schema, "Append", "None")


class _Excess(StatefulProcessor):
    """Piles up what exceeds an allowance, never below 0, as exact text."""

    def __init__(self, value: str, order: Sequence[str], allowance: int, out: str) -> None:
        self.value, self.order, self.allowance, self.out = value, order, allowance, out

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.excess = handle.getValueState("excess", "excess string")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = in_order(rows, self.order)
        before = int(self.excess.get()[0]) if self.excess.exists() else 0
        found = list(accumulate(map(int, batch[self.value]), lambda e, v: max(e + v - self.allowance, 0), initial=before))[1:]
        self.excess.update((str(found[-1]),))
        batch[self.out] = pd.Series([Decimal(e) for e in found], dtype=object)
        yield batch


def running_excess(df: DataFrame, key: str, value: str, order: Sequence[str], allowance: int, out: str = "excess") -> DataFrame:
    """Each row of a stream with how much its key's integer ``value`` has piled
    up above ``allowance`` a row; smaller values work it off, down to 0."""
    schema = T.StructType([*df.schema.fields, T.StructField(out, T.DecimalType(38, 0))])
    return df.groupBy(key).transformWithStateInPandas(_Excess(value, order, allowance, out), schema, "Append", "None")


class _RecentRows(StatefulProcessor):
    """Keeps a key's last rows as a list of at most ``size - 1`` entries, each
    with its number."""

    def __init__(self, columns: Sequence[str], schema: str, order: Sequence[str], size: int, slide: int, out: str) -> None:
        self.columns, self.schema, self.order = list(columns), schema, order
        self.size, self.slide, self.out = size, slide, out

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.recent = handle.getListState("recent", f"number bigint, {self.schema}")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        kept = list(self.recent.get()) if self.recent.exists() else []
        before = kept[-1][0] if kept else 0
        batch = in_order(rows, self.order)
        entries = [tuple(r[1:]) for r in kept] + list(batch[self.columns].astype(object).itertuples(index=False, name=None))
        number = before + 1 + np.arange(len(batch))
        due = np.flatnonzero(number % self.slide == 0)
        last = len(kept) + due + 1
        found = batch.iloc[due].reset_index(drop=True)
        for i, column in enumerate(self.columns):
            found[f"{self.out}_{column}"] = pd.Series([[e[i] for e in entries[max(end - self.size, 0) : end]] for end in last], dtype=object)
        after = max(self.size - 1, 1)
        first = before + len(batch) - len(entries) + 1
        self.recent.put([(first + i, *entries[i]) for i in range(max(len(entries) - after, 0), len(entries))])
        yield found


def recent_rows(df: DataFrame, key: str, columns: Sequence[str], order: Sequence[str], size: int, slide: int, out: str = "recent") -> DataFrame:
    """At every ``slide``-th row of a key, that row with its last ``size``
    rows, itself included: an array ``<out>_<column>`` for each of ``columns``.

    Early arrays are shorter.  With ``slide`` equal to ``size`` they are the
    consecutive groups of that many rows; an incomplete group waits for more.
    Rows without a key form a group of their own."""
    entry = [df.schema[c] for c in columns]
    schema = T.StructType([*df.schema.fields, *(T.StructField(f"{out}_{f.name}", T.ArrayType(f.dataType)) for f in entry)])
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in entry)
    return df.groupBy(key).transformWithStateInPandas(_RecentRows(columns, kept, order, size, slide, out), schema, "Append", "None")


class _NewestCells(StatefulProcessor):
    """Knows the newest version of each of a row's cells, as a map of which
    only the entries written to are read or changed."""

    def __init__(self, cell: Sequence[str], version: Sequence[str]) -> None:
        self.cell, self.version = list(cell), list(version)

    def init(self, handle: StatefulProcessorHandle) -> None:
        names = ", ".join(f"c{i} string" for i in range(len(self.cell)))
        numbers = ", ".join(f"v{i} bigint" for i in range(len(self.version)))
        self.newest = handle.getMapState("newest", names, numbers)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = in_order(rows, self.version).drop_duplicates(self.cell, keep="last")
        wins = []
        for name, version in zip(batch[self.cell].itertuples(index=False, name=None), batch[self.version].itertuples(index=False, name=None), strict=True):
            known = self.newest.getValue(name) if self.newest.containsKey(name) else None
            wins.append(known is None or version > tuple(known))
            if wins[-1]:
                self.newest.updateValue(name, tuple(map(int, version)))
        yield batch[np.array(wins, dtype=bool)]


def newest_cells(df: DataFrame, row_key: str, cell: Sequence[str], version: Sequence[str]) -> DataFrame:
    """The writes of a stream that are newer than all before them to the same
    cell: one at most for each cell and batch.

    ``version`` are integer columns that order the writes.  A store that takes
    these writes as they come ends up with the newest one of each cell, even if
    older writes arrive late or a batch is repeated."""
    return df.groupBy(row_key).transformWithStateInPandas(_NewestCells(cell, version), df.schema, "Append", "None")


class _MemberTotals(StatefulProcessor):
    """Keeps a map of totals; an entry is only written if it changed."""

    def __init__(self, member: str, value: str, order: Sequence[str], out: str) -> None:
        self.member, self.value, self.order, self.out = member, value, order, out

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.totals = handle.getMapState("totals", "member string", "total bigint")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = in_order(rows, self.order)
        known = {m: self.totals.getValue((m,))[0] for m in set(batch[self.member]) if self.totals.containsKey((m,))}
        whole = dict(known)
        if known or batch[self.member].duplicated().any():
            whole = {m[0]: t[0] for m, t in self.totals.iterator()} if self.totals.exists() else {}
        found, changed = [], {}
        for member, value in zip(batch[self.member], batch[self.value], strict=True):
            new = member not in whole
            whole[member] = changed[member] = whole.get(member, 0) + int(value)
            found.append(list(({member: whole[member]} if new else dict(whole)).items()))
        for member, total in changed.items():
            self.totals.updateValue((member,), (total,))
        batch[self.out] = pd.Series([dict(f) for f in found], dtype=object)
        yield batch


def member_totals(df: DataFrame, key: str, member: str, value: str, order: Sequence[str], out: str = "totals") -> DataFrame:
    """Each row of a stream with its key's totals by member: only the row's own
    entry if the member is new, else the whole map."""
    schema = T.StructType([*df.schema.fields, T.StructField(out, T.MapType(T.StringType(), T.LongType()))])
    return df.groupBy(key).transformWithStateInPandas(_MemberTotals(member, value, order, out), schema, "Append", "None")


class _ExpiringCount(StatefulProcessor):
    """A count that Spark itself drops once it was idle for long enough."""

    def __init__(self, order: Sequence[str], idle_seconds: float, out: str) -> None:
        self.order, self.idle, self.out = order, int(idle_seconds * 1000), out

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.count = handle.getValueState("count", "n bigint", self.idle)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = in_order(rows, self.order)
        before = self.count.get()[0] if self.count.exists() else 0
        batch[self.out] = before + 1 + np.arange(len(batch), dtype="int64")
        self.count.update((int(before + len(batch)),))
        yield batch


def expiring_counts(df: DataFrame, key: str, order: Sequence[str], idle_seconds: float, out: str = "count") -> DataFrame:
    """Running count per key of a stream, which starts again at 1 when the key
    got no row for ``idle_seconds`` of processing time.  Idle keys hold no
    state.  A batch is one moment, so all its rows count on."""
    schema = T.StructType([*df.schema.fields, T.StructField(out, T.LongType())])
    return df.groupBy(key).transformWithStateInPandas(_ExpiringCount(order, idle_seconds, out), schema, "Append", "ProcessingTime")


#: Rows that an entry of a state list holds at most.  The store takes and gives
#: entries one by one, at a cost that hardly depends on their size.
ENTRY_ROWS = 1000


def kept_rows(state: ListState) -> list[tuple]:
    """The rows that ``keep_rows`` left in a state list."""
    return [row for entry in state.get() for row in zip(*entry, strict=True)] if state.exists() else []


def keep_rows(state: ListState, rows: Sequence[tuple]) -> None:
    """Replace a state list by ``rows``, many to an entry: its columns are
    arrays, one for each column of the rows."""
    entries = [tuple(map(list, zip(*rows[i : i + ENTRY_ROWS], strict=True))) for i in range(0, len(rows), ENTRY_ROWS)]
    state.put(entries) if entries else state.clear()


class _InForce(StatefulProcessor):
    """Holds events back until the watermark has passed them, so that every
    rule up to their time is known.  A timer wakes the key for its earliest
    event in case no more rows come."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        entry = "at array<bigint>, id array<bigint>, body array<string>"
        self.events = handle.getListState("events", entry)
        self.rules = handle.getListState("rules", entry)

    def _due(self, key, events: list[tuple], rules: list[tuple], watermark: int) -> pd.DataFrame:
        """Judge the events up to ``watermark``, keep the others and all rules
        that may still be needed."""
        events.sort(key=lambda e: e[:2])
        rules.sort(key=lambda r: r[:2])
        found, at, current = [], 0, None
        for event in events:
            if event[0] > watermark * 1000:
                break
            while at < len(rules) and rules[at][0] <= event[0]:
                current, at = rules[at], at + 1
            found.append((*key, *event, current and current[2]))
        waiting = events[len(found) :]
        passed = sum(r[0] <= watermark * 1000 for r in rules)
        keep_rows(self.events, waiting)
        keep_rows(self.rules, rules[max(passed - 1, 0) :])
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        if waiting:
            self.handle.registerTimer(-(-waiting[0][0] // 1000))
        return pd.DataFrame(found, columns=["key", "part", "at", "id", "body", "rule"], dtype=object)

    def _state(self) -> tuple[list[tuple], list[tuple]]:
        return kept_rows(self.events), kept_rows(self.rules)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        events, rules = self._state()
        for batch in rows:
            for rule, *entry in batch[["is_rule", "micros", "id", "body"]].itertuples(index=False, name=None):
                (rules if rule else events).append((int(entry[0]), int(entry[1]), entry[2]))
        yield from self._found(self._due(key, events, rules, timerValues.getCurrentWatermarkInMs()))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield from self._found(self._due(key, *self._state(), timerValues.getCurrentWatermarkInMs()))

    @staticmethod
    def _found(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        if len(rows):
            yield rows.astype({"part": "int32", "at": "int64", "id": "int64"})


def rules_in_force(events: DataFrame, rules: DataFrame, key: str, at: str, event_id: str, rule_id: str, parts: int = 16) -> DataFrame:
    """Each event of a stream with the rule of the same ``key`` that was in
    force at its time, from a second stream: the one with the greatest ``at``
    and id not after the event.  Added as struct ``rule``, null without one.

    Both streams need a watermark on ``at``.  An event is judged once both have
    passed its time, so the result does not depend on which is read first; it
    also means that each stream has to send a row now and then.  Events of a
    busy key are spread over ``parts``; the few rules go to each of them."""
    def packed(df: DataFrame, id_: str, is_rule: bool, part: Column) -> DataFrame:
        body = F.to_json(F.struct(*(c for c in df.columns if c != at)))
        return df.select(F.col(key).alias("key"), part.alias("part"), F.col(at).alias("time"), F.unix_micros(at).alias("micros"),
                         F.col(id_).cast("bigint").alias("id"), F.lit(is_rule).alias("is_rule"), body.alias("body"))

    both = packed(events, event_id, False, F.pmod(F.xxhash64(event_id), F.lit(parts)).cast("int")).union(
        packed(rules, rule_id, True, F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))))
    schema = f"key {events.schema[key].dataType.simpleString()}, part int, at bigint, id bigint, body string, rule string"
    judged = both.groupBy("key", "part").transformWithStateInPandas(_InForce(), schema, "Append", "EventTime")
    fields = T.StructType([f for f in events.schema.fields if f.name != at])
    event = F.from_json("body", fields).alias("event")
    rule = F.from_json("rule", T.StructType([f for f in rules.schema.fields if f.name != at])).alias("rule")
    return judged.select(F.timestamp_micros("at").alias(at), event, rule).select(at, "event.*", "rule")


class _Earning(StatefulProcessor):
    """A running total, and the rules whose limit it has once exceeded."""

    def __init__(self, value: str, limit: str, rule: str, order: Sequence[str]) -> None:
        self.value, self.limit, self.rule, self.order = value, limit, rule, order

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.total = handle.getValueState("total", "total string")
        self.earned = handle.getMapState("earned", "rule string", "seen boolean")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = in_order(rows, self.order)
        before = Decimal(self.total.get()[0]) if self.total.exists() else Decimal(0)
        totals = list(accumulate(batch[self.value], initial=before))[1:]
        first, known = [], set()
        for total, limit, rule in zip(totals, batch[self.limit], batch[self.rule], strict=True):
            exceeded = limit is not None and total > limit and rule not in known
            first.append(exceeded and not self.earned.containsKey((rule,)))
            if exceeded:
                known.add(rule)
            if first[-1]:
                self.earned.updateValue((rule,), (True,))
        self.total.update((str(totals[-1]),))
        batch["total"], batch["first"] = pd.Series(totals, dtype=object), np.array(first, dtype=bool)
        yield batch


def earning_totals(df: DataFrame, key: str, value: str, limit: str, rule: str, order: Sequence[str]) -> DataFrame:
    """Each row of a stream with the running ``total`` of its key's decimal
    ``value``, and ``first``: whether this row is the first whose total exceeds
    the ``limit`` under that ``rule`` (text).  A null limit is never exceeded."""
    schema = T.StructType([*df.schema.fields, T.StructField("total", df.schema[value].dataType), T.StructField("first", T.BooleanType())])
    return df.groupBy(key).transformWithStateInPandas(_Earning(value, limit, rule, order), schema, "Append", "None")
