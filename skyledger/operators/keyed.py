"""Keyed writes: first-write-wins inserts and upserts, as joins.

Parquet has no unique index, so the conflict rules a database would enforce
on insert are expressed as aggregations and joins that Catalyst plans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """One row per key: the row smallest by ``order_by`` (NULLs first).

    Exact copies collapse to one row. Implemented as ``min`` over a struct
    led by the ordering columns, which aggregates partially on the map side
    before the shuffle, so a key delivered many times costs one row of
    shuffle per map partition rather than every copy. The shuffle is on the
    full key, so one hot place spreads over all its hours.
    """
    keys, order_by = list(keys), list(order_by)
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    winner = F.min(F.struct(*order_by, *rest)).alias("_first")
    picked = df.groupBy(*keys).agg(winner)
    return picked.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in order_by + rest]).select(
        *df.columns
    )


def by_day(df: DataFrame, place: str, time: str = "time") -> DataFrame:
    """Rows with their ``_day``, all those of a place and day in one partition.

    An aggregation by place, ``_day`` and time that follows sorts one shuffle
    partition at a time, and not all rows of a dense file. The hours of a day
    have most values in common, so they take little room on the way.
    """
    return df.withColumn("_day", F.to_date(time)).repartition(place, "_day")


def first_per_hour(df: DataFrame, place: str, order_by: Sequence[str]) -> DataFrame:
    """``first_per_key`` for the key (``place``, time), in memory bounded by a shuffle partition."""
    return first_per_key(by_day(df, place), [place, "_day", "time"], order_by).drop("_day")


def first_new_per_hour(df: DataFrame, stored: DataFrame | None, place: str, order_by: Sequence[str]) -> DataFrame:
    """``first_per_hour`` of the hours that are not among the ``stored`` (``place``, time).

    A stored hour sorts before all its deliveries, so one shuffle finds what is
    first and what is new.
    """
    if stored is None:
        return first_per_hour(df, place, order_by)
    known = stored.select(place, "time").withColumn("_new", F.lit(False))
    both = df.withColumn("_new", F.lit(True)).unionByName(known, allowMissingColumns=True)
    return first_per_hour(both, place, ["_new", *order_by]).where("_new").drop("_new")


def new_keys_only(batch: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Batch rows whose key the target does not hold yet (a left anti join)."""
    return batch.join(target.select(*keys), list(keys), "left_anti")


def insert_if_absent(
    batch: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Rows to append: first row per key in arrival order, new to the target.

    First write wins both against stored rows and within the batch.
    """
    return new_keys_only(first_per_key(batch, keys, order_by), target, keys)


def upsert(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    replace: Sequence[str],
    keep: Sequence[str],
    stamp: str | None = None,
    stamp_value: Column | None = None,
) -> DataFrame:
    """Merge ``updates`` into ``target`` by ``keys``; deletes nothing.

    On a match the ``replace`` columns come from the update, NULLs included
    (a new NULL overwrites), and the ``keep`` columns stay as stored. New
    keys are inserted with the update's values. Stored keys without an
    update are kept unchanged. ``stamp`` is set to ``stamp_value`` on every
    inserted or replaced row. Adds a ``_change`` column: 'inserted',
    'updated' or 'kept'.

    The caller guarantees unique keys in ``updates``.
    """
    keys, replace, keep = list(keys), list(replace), list(keep)
    t = target.select(*keys, *keep, *replace, *([stamp] if stamp else [])).withColumn(
        "_t", F.lit(True)
    )
    u = updates.select(*keys, *keep, *replace).withColumn("_u", F.lit(True))
    t_cols = {c: F.col(f"t.{c}") for c in t.columns}
    u_cols = {c: F.col(f"u.{c}") for c in u.columns}
    joined = t.alias("t").join(u.alias("u"), keys, "full_outer")
    matched_update = u_cols["_u"].isNotNull()
    out = []
    for c in keys:
        out.append(F.col(c))
    for c in keep:
        out.append(F.when(t_cols["_t"].isNotNull(), t_cols[c]).otherwise(u_cols[c]).alias(c))
    for c in replace:
        out.append(F.when(matched_update, u_cols[c]).otherwise(t_cols[c]).alias(c))
    if stamp:
        out.append(
            F.when(matched_update, stamp_value).otherwise(t_cols[stamp]).alias(stamp)
        )
    change = (
        F.when(t_cols["_t"].isNull(), F.lit("inserted"))
        .when(matched_update, F.lit("updated"))
        .otherwise(F.lit("kept"))
    )
    out.append(change.alias("_change"))
    return joined.select(*out)
