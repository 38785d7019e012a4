"""Row logic of keyed merges on tables that have no MERGE statement.

Both functions are pure ``DataFrame -> DataFrame`` transforms; writing the result is
the table store's job (:mod:`pitwall.operators.tables`).  Keys are compared NULL-safe,
so a NULL key part matches itself instead of piling up a new copy on every run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _key_match(left: DataFrame, right: DataFrame, keys) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def upsert_rows(target: DataFrame, source: DataFrame, keys) -> DataFrame:
    """Replace matched rows whole, insert new ones, keep every other target row.

    The source must hold each key at most once (see :func:`classify_keys`).  Plan: one
    anti join of the target against the source keys, then a union."""
    keys = list(keys)
    src_keys = source.select(*keys)
    kept = target.join(src_keys, _key_match(target, src_keys, keys), "left_anti")
    return kept.unionByName(source.select(*target.columns))


def merge_selected(
    target: DataFrame,
    source: DataFrame,
    keys,
    update_cols,
    now: Column,
    created_col: str = "created_date",
    updated_col: str = "updated_date",
) -> DataFrame:
    """Merge that updates only some columns of matched rows.

    A matched row takes ``update_cols`` from the source (a source NULL overwrites the
    old value) and ``updated_col = now``; its other columns stay.  A new key is inserted
    with ``created_col = now`` and a NULL ``updated_col``.  Unmatched target rows stay
    as they are.  Plan: one full outer join with presence flags."""
    keys = list(keys)
    update_cols = set(update_cols)
    t = target.withColumn("_in_target", F.lit(True)).alias("t")
    s = source.withColumn("_in_source", F.lit(True)).alias("s")
    cond = reduce(lambda a, b: a & b, [F.col(f"t.{k}").eqNullSafe(F.col(f"s.{k}")) for k in keys])
    joined = t.join(s, cond, "full_outer")
    in_t = F.col("t._in_target").isNotNull()
    in_s = F.col("s._in_source").isNotNull()
    out = []
    for name in target.columns:
        tc, sc = F.col(f"t.{name}"), F.col(f"s.{name}") if name in source.columns else None
        if name == created_col:
            expr = F.when(in_t, tc).otherwise(now)
        elif name == updated_col:
            expr = F.when(in_t & in_s, now).when(in_t, tc)
        elif name in update_cols or name in keys:
            expr = F.when(in_s, sc).otherwise(tc)
        elif sc is not None:
            expr = F.when(in_t, tc).otherwise(sc)
        else:
            expr = tc
        out.append(expr.cast(target.schema[name].dataType).alias(name))
    return joined.select(*out)
