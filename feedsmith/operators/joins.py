"""Equi-joins of a large feed to a lookup table.

The joins are plain: Spark broadcasts a side whose size in bytes is small enough, and its adaptive
execution splits the partitions of hot keys, null ones included. Where only counts or distinct
values of a key are needed, callers reduce the feed to those before joining.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsmith.functions.numbers import to_nullable_int
from feedsmith.functions.text import to_join_key
from feedsmith.operators.columns import backticked, drop_if_present, quoted, rename_columns

_L = "_fs_left"
_R = "_fs_right"


def _ref(alias: str, name: str) -> Column:
    return F.col(f"{alias}.`{name.replace('`', '``')}`")


def _pairs(on) -> list[tuple[str, str]]:
    if isinstance(on, str):
        return [(on, on)]
    return [(k, k) if isinstance(k, str) else tuple(k) for k in on]


def _plain_join(left: DataFrame, right: DataFrame, pairs, how: str, null_safe: bool) -> DataFrame:
    conditions = []
    for lk, rk in pairs:
        lc, rc = _ref(_L, lk), _ref(_R, rk)
        conditions.append(lc.eqNullSafe(rc) if null_safe else lc == rc)
    joined = left.alias(_L).join(right.alias(_R), reduce(and_, conditions), how)
    left_cols = [f"{_L}.{backticked(c)}" for c in left.columns]
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined.select(*left_cols)
    right_keys = {rk for _, rk in pairs}
    right_cols = [f"{_R}.{backticked(c)}" for c in right.columns if c not in right_keys]
    return joined.select(*left_cols, *right_cols)


def key_join(
    left: DataFrame,
    right: DataFrame,
    on,
    how: str = "left",
    null_safe: bool = True,
    broadcast: bool = False,
) -> DataFrame:
    """Join ``left`` (the large feed) to ``right`` (a lookup) on equal keys.

    ``on`` is a key name or a list of names or ``(left_key, right_key)`` pairs. With ``null_safe``
    a null key equals a null key. The result has the left columns in order, then the right
    columns other than its keys (none for semi and anti joins); a caller renames clashing names
    first. ``broadcast`` is for sides that the caller knows to be bounded.
    """
    pairs = _pairs(on)
    return _plain_join(left, F.broadcast(right) if broadcast else right, pairs, how, null_safe)


def suffix_clashes(left: DataFrame, right: DataFrame, right_keys) -> tuple[DataFrame, DataFrame]:
    """Rename non-key columns present on both sides to ``name_x`` (left) and ``name_y`` (right)."""
    keys = set(right_keys)
    clashes = [c for c in right.columns if c not in keys and c in set(left.columns)]
    if not clashes:
        return left, right
    return (
        rename_columns(left, {c: f"{c}_x" for c in clashes}),
        rename_columns(right, {c: f"{c}_y" for c in clashes}),
    )


def lookup_join(feed: DataFrame, lookup: DataFrame, feed_key: str, lookup_key: str) -> DataFrame:
    """Left join keeping the feed's key and adding every other lookup column; every matching
    lookup row gives its own output row, and a null key matches a null lookup key."""
    helper = "_fs_lookup_key"
    lookup = rename_columns(lookup, {lookup_key: helper})
    feed, lookup = suffix_clashes(feed, lookup, [helper])
    return key_join(feed, lookup, [(feed_key, helper)], "left", null_safe=True)


def dictionary(lookup: DataFrame, key: str, value: str, order_by: str | None = None) -> DataFrame:
    """One row per key: the value of the last lookup row for that key, by ``order_by``
    (the value itself when no order is given)."""
    order = order_by or value
    return lookup.groupBy(quoted(key)).agg(F.max_by(quoted(value), quoted(order)).alias(value))


def exclude_known(feed: DataFrame, feed_key: str, known: DataFrame, known_key: str) -> DataFrame:
    """Rows of ``feed`` whose key is not among ``known``; null keys are kept and nothing is deduplicated."""
    return key_join(feed, known.select(quoted(known_key)), [(feed_key, known_key)], "left_anti", null_safe=False)


def encode_join(
    feed: DataFrame, lookup: DataFrame, column: str, id_name: str, lookup_id: str = "id", lookup_name: str = "name", keep_name: bool = False
) -> DataFrame:
    """Replace ``column`` by ``id_name`` from an exact left join on the lookup's names; a name
    held by several lookup rows multiplies feed rows, a miss gives a null id. With ``keep_name``,
    ``column`` stays beside the id."""
    feed = drop_if_present(feed, [id_name]).withColumn(column, to_join_key(quoted(column)))
    ids = lookup.select(to_nullable_int(quoted(lookup_id)).alias(id_name), quoted(lookup_name))
    joined = lookup_join(feed, ids, column, lookup_name)
    return joined if keep_name else drop_if_present(joined, [column])


def dictionary_lookup(
    feed: DataFrame, lookup: DataFrame, column: str, id_name: str, lookup_id: str = "id", lookup_name: str = "name", order_by: str | None = None
) -> DataFrame:
    """Add ``id_name``: one id per name (the last lookup row by ``order_by``, else the largest
    id), so the feed's row count holds."""
    one = dictionary(lookup, lookup_name, lookup_id, order_by).select(
        quoted(lookup_name).alias("_fs_name"), quoted(lookup_id).alias(id_name)
    )
    return key_join(feed, one, [(column, "_fs_name")], "left", null_safe=True)
