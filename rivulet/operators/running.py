"""Per-key running aggregates that scale past hot keys.

A running aggregate over ``Window.partitionBy(keys).orderBy(order)`` puts
every row of a key into one task.  When one key holds a large share of the
data (a common word, a busy device, a global watermark with no key at all)
that task is the whole job.  ``prefix_scan`` splits the order into blocks:

1. within each ``(key, block)`` a windowed running aggregate (parallel over
   blocks, bounded by the block size);
2. one summary row per ``(key, block)``, and over those few rows the
   aggregate of all *earlier* blocks of the key (the carried-in prefix);
3. the prefix is joined back on ``(key, block)`` and combined.

Only the rows themselves are shuffled in full (on ``(key, block)``, for
step 1); the summary of step 2 is a partial aggregation of the same input,
a few values per key and block, and the join of step 3 keeps the big side's
partitioning (adaptive execution broadcasts the summary when it is small).
Only associative aggregates are supported: sum, max, min; count and lag are
expressed through them.  ``prefix_scans`` computes several of them in one
pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_AGGS = {"sum": F.sum, "max": F.max, "min": F.min}

# Default block width for integer ids: rows of one key within this many ids
# are scanned by one task.
ID_BLOCK = 1 << 18
# Block width for a scan with no key over integer ids: narrower, so the scan
# has many tasks; used with two summary levels, since the number of blocks
# grows with the input.
GLOBAL_ID_BLOCK = 1 << 15


def id_block(col: str | Column, width: int = ID_BLOCK) -> Column:
    """Block of an integer id column, for orders that start with that id."""
    c = F.col(col) if isinstance(col, str) else col
    return F.floor(c / F.lit(width))


def time_block(col: str | Column, seconds: int) -> Column:
    """Block of a timestamp column, for orders that start with that time."""
    c = F.col(col) if isinstance(col, str) else col
    return F.floor(F.unix_micros(c) / F.lit(seconds * 1_000_000))


def _cols(xs: Sequence[str | Column]) -> list[Column]:
    return [F.col(x) if isinstance(x, str) else x for x in xs]


def prefix_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    block: Column,
    value: Column,
    agg: str,
    out: str,
    inclusive: bool = True,
) -> DataFrame:
    """Add column ``out``: the running ``agg`` (sum, max or min) of ``value``
    over the rows of the same ``keys`` up to this row in ``order`` (``inclusive``)
    or strictly before it.  ``block`` must not decrease along ``order``; it
    decides how a key's history is cut into parallel tasks.  Rows with null
    keys form their own group.  The result is the same for any block choice.
    """
    return prefix_scans(df, keys, order, block, [(out, value, agg, inclusive)])


# Blocks per super-block when the per-block summaries are themselves scanned
# block-wise (``levels=2``): a key's top-level prefix then covers 1/1024 of
# its blocks.
SUMMARY_FANOUT = 1024
SUMMARY_LEVELS = 1


def prefix_scans(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    block: Column,
    specs: Sequence[tuple[str, Column, str, bool]],
    levels: int = SUMMARY_LEVELS,
) -> DataFrame:
    """Several running aggregates over the same keys and order in one pass:
    ``specs`` lists ``(out, value, agg, inclusive)``.  One shuffle, one window
    operator and one join serve all of them.

    The carried-in prefix over a key's blocks runs in one task per key over
    one summary row per block.  With ``levels=2`` that prefix is itself
    computed block-wise, so the last single-task step per key sees one row
    per ``SUMMARY_FANOUT`` blocks; it costs a second scan of the summaries
    and pays off only when a key spans millions of blocks."""
    tag = f"__scan{levels}"
    k, b = f"{tag}_key", f"{tag}_block"
    key = F.struct(*[F.col(c) for c in keys]) if keys else F.lit(0)
    d = df.withColumn(k, key).withColumn(b, block)
    w = Window.partitionBy(k, b).orderBy(*_cols(order))
    helpers = [k, b]
    summary_aggs, carries = [], []
    for i, (out, value, agg, inclusive) in enumerate(specs):
        fn = _AGGS[agg]
        v, local, carry = f"{tag}_v{i}", f"{tag}_l{i}", f"{tag}_c{i}"
        frame_end = Window.currentRow if inclusive else -1
        frame = w.rowsBetween(Window.unboundedPreceding, frame_end)
        d = d.withColumn(v, value).withColumn(local, fn(v).over(frame))
        summary_aggs.append(fn(v).alias(carry))
        carries.append((carry, agg))
        helpers += [v, local, carry]
    summary = d.groupBy(k, b).agg(*summary_aggs)
    if levels > 1:
        # prefix over the key's earlier blocks, scanned in super-blocks
        summary = prefix_scans(
            summary, [k], [b], F.floor(F.col(b) / F.lit(SUMMARY_FANOUT)),
            [(c, F.col(c), agg, False) for c, agg in carries], levels - 1)
    else:
        w_blocks = Window.partitionBy(k).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
        summary = summary.select(k, b, *[_AGGS[agg](c).over(w_blocks).alias(c) for c, agg in carries])
    d = d.join(summary, on=[k, b], how="left")
    for i, (out, _, agg, _) in enumerate(specs):
        local, carry = F.col(f"{tag}_l{i}"), F.col(f"{tag}_c{i}")
        if agg == "sum":
            combined = F.when(local.isNull() & carry.isNull(), F.lit(None)).otherwise(
                F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0)))
        elif agg == "max":
            combined = F.greatest(carry, local)
        else:
            combined = F.least(carry, local)
        d = d.withColumn(out, combined)
    return d.drop(*helpers)


def running_count(df, keys, order, block, out="count", inclusive=True):
    """Number of rows of the same keys up to this row (a row number when
    ``inclusive``)."""
    r = prefix_scan(df, keys, order, block, F.lit(1).cast("bigint"), "sum", out, inclusive)
    return r.withColumn(out, F.coalesce(F.col(out), F.lit(0)).cast("bigint"))


def previous_value(df, keys, order, block, value: Column, out: str) -> DataFrame:
    """The value of the previous row of the same keys in ``order`` (a lag that
    survives hot keys): the greatest ``(order, value)`` strictly before."""
    packed = F.struct(*[c.alias(f"o{i}") for i, c in enumerate(_cols(order))], value.alias("v"))
    r = prefix_scan(df, keys, order, block, packed, "max", out, inclusive=False)
    return r.withColumn(out, F.col(out)["v"])


def running_sum(df, keys, value, order, block, out="total", emit="each"):
    """Running sum per key, one row per input row (``emit="each"``) or only the
    final total per key (``emit="final"``)."""
    v = F.col(value) if isinstance(value, str) else value
    if emit == "final":
        return df.groupBy(*keys).agg(F.sum(v).alias(out))
    return prefix_scan(df, keys, order, block, v, "sum", out)


def running_max(df, keys, value, order, block, out="max_value", emit="each"):
    """Running maximum per key."""
    v = F.col(value) if isinstance(value, str) else value
    if emit == "final":
        return df.groupBy(*keys).agg(F.max(v).alias(out))
    return prefix_scan(df, keys, order, block, v, "max", out)


def running_max_by(df, keys, value, tiebreak, payload: Column, order, block, out="best", emit="each"):
    """The payload of the row holding the greatest ``value`` so far; on a tie
    the smallest ``tiebreak`` wins."""
    packed = F.struct(F.col(value).alias("v"), (-F.col(tiebreak)).alias("t"), payload.alias("p"))
    if emit == "final":
        return df.groupBy(*keys).agg(F.max(packed)["p"].alias(out))
    r = prefix_scan(df, keys, order, block, packed, "max", out)
    return r.withColumn(out, F.col(out)["p"])


def running_mean(df, keys, value, order, block, out="mean", emit="each"):
    """Running mean per key, from a running sum and count.  Sums are exact
    decimals, so the mean does not depend on how blocks are cut; only the
    division is in double precision."""
    v = F.col(value) if isinstance(value, str) else value
    if emit == "final":
        return df.groupBy(*keys).agg(F.avg(v).alias(out))
    r = prefix_scans(df, keys, order, block, [("__mean_sum", v, "sum", True),
                                              ("__mean_n", F.lit(1).cast("bigint"), "sum", True)])
    return r.withColumn(out, (F.col("__mean_sum").cast("double") / F.col("__mean_n"))).drop(
        "__mean_sum", "__mean_n"
    )


def running_reduce(df, keys, agg: str, value, order, block, out="acc", emit="each"):
    """Running fold with an associative combiner named by ``agg`` (sum, max,
    min); the first row of a key passes through unchanged."""
    v = F.col(value) if isinstance(value, str) else value
    if emit == "final":
        return df.groupBy(*keys).agg(_AGGS[agg](v).alias(out))
    return prefix_scan(df, keys, order, block, v, agg, out)
