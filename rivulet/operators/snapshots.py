"""Per-row snapshots of a key's collection state.

Some running aggregates emit, for every row, the whole collection kept for
its key so far: the distinct names of a department newest first, or a map of
name to running total.  Re-aggregating the full history for every row
(``collect_list`` over a growing frame) costs the square of the key's row
count.  Here every member instead gets *validity ranges*: a member's latest
version, written at order position ``L``, is in force for the rows
``L <= r < next`` where ``next`` is the member's following appearance.  A row's
snapshot is the set of versions whose range holds it.  Ranges are cut into
order blocks and matched to rows with an equi-join on ``(key, block)`` plus a
range test, so the work follows the output size (plus at most a block's
worth of candidates per row), and a hot key spreads over its blocks.

Positions should be gapless per key (``numbered``): blocks are spans of
positions, and with wide gaps a long-lived version would cover many empty ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.operators.running import id_block, prefix_scan, running_count

# Order positions per block when matching rows to member versions.
SNAPSHOT_BLOCK = 512


def numbered(df: DataFrame, keys: Sequence[str], pos: str, out: str = "nth") -> DataFrame:
    """Number the rows of each key from 1 in the order of the integer ``pos``."""
    return running_count(df, keys, [pos], id_block(pos), out=out)


def _next_position(df: DataFrame, keys: Sequence[str], pos: str, out: str) -> DataFrame:
    """The next ``pos`` of the same keys (the following appearance), found as
    a running minimum in reverse order."""
    rev_block = -F.floor(F.col(pos) / F.lit(1 << 18))
    return prefix_scan(df, keys, [F.col(pos).desc()], rev_block, F.col(pos), "min", out, inclusive=False)


def member_versions(df: DataFrame, keys: Sequence[str], member: str, pos: str) -> DataFrame:
    """Each appearance of a member with the range of positions ``[pos,
    until)`` over which it is the member's latest appearance (``until`` null
    for the last one)."""
    return _next_position(df, [*keys, member], pos, "until")


def snapshot(rows: DataFrame, versions: DataFrame, keys: Sequence[str], pos: str, payload: Column,
             out: str = "members", block: int = SNAPSHOT_BLOCK, keep: Sequence[str] = ()) -> DataFrame:
    """For every row (``keys``, ``pos``) the list of member versions of the
    same keys in force at the row, as ``payload`` structs sorted ascending.

    ``versions`` needs ``keys``, ``pos``, ``until`` and the columns used by
    ``payload``; a version is in force for rows with ``pos <= r < until``.
    ``keep`` names further columns of ``rows`` to carry along.
    """
    last = rows.groupBy(*keys).agg(F.max(pos).alias("__last"))
    v = versions.join(last, on=list(keys), how="inner")
    end = F.coalesce(F.col("until") - 1, F.col("__last"))
    blocks = F.sequence(F.floor(F.col(pos) / block), F.floor(end / block))
    v = v.select(*keys, F.col(pos).alias("__from"), F.coalesce(F.col("until"), F.col("__last") + 1).alias("__to"),
                 payload.alias("__p"), F.explode(blocks).alias("__b"))
    r = rows.select(*keys, *keep, F.col(pos).alias("__r"), F.floor(F.col(pos) / block).alias("__b"))
    j = r.join(v, on=[*keys, "__b"], how="inner").where(
        (F.col("__from") <= F.col("__r")) & (F.col("__r") < F.col("__to"))
    )
    g = j.groupBy(*keys, *keep, "__r").agg(F.sort_array(F.collect_list("__p")).alias(out))
    return g.withColumnRenamed("__r", pos)
