"""Row-level checks on merge keys and deduplication of a delivery.

Both are window operators partitioned by the key, so one shuffle on the key and a
sort inside each partition do all the work; nothing is collected.  Key groups are
small (one race, driver and lap at most), so a hot race or driver does not make a
hot window partition.  Rows whose key is NULL are split off before the window,
so they never pile up in one partition either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import any_null

NULL_KEY = "null_key"
CONFLICTING_KEY = "conflicting_key"
REJECTED = (NULL_KEY, CONFLICTING_KEY)
# Labels of rows that are dropped without being quarantined.
IDENTICAL_REPEAT = "identical_repeat"
SUPERSEDED = "superseded"


def lowest_first(df: DataFrame, group_cols, order_col: str):
    """Window that orders a group by ``order_col`` and then by every other column, so the
    first row never depends on file order."""
    group_cols = list(group_cols)
    rest = [c for c in df.columns if c not in group_cols and c != order_col]
    return Window.partitionBy(*group_cols).orderBy(
        F.col(order_col).asc_nulls_last(), *[F.col(c).asc_nulls_first() for c in rest]
    )


def keep_lowest(df: DataFrame, group_cols, order_col: str) -> DataFrame:
    """Keep one row per group: the one with the lowest ``order_col``.

    NULL group values form a group of their own."""
    w = lowest_first(df, group_cols, order_col)
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def label_lowest(df: DataFrame, group_cols, order_col: str, reason_col: str) -> DataFrame:
    """As :func:`keep_lowest`, but label the other rows ``superseded`` instead of dropping them."""
    w = lowest_first(df, group_cols, order_col)
    return df.withColumn(
        reason_col, F.when(F.row_number().over(w) > 1, F.lit(SUPERSEDED)).cast("string")
    )


def classify_keys(df: DataFrame, keys, reason_col: str = "reject_reason",
                  keep_repeats: bool = False) -> DataFrame:
    """Label every row of a batch by the state of its merge key.

    Adds ``reason_col``: NULL for a row that may be written, ``null_key`` when a key part
    is NULL, ``conflicting_key`` when rows with the same key differ in another column.
    Identical repeats of a good row count once: they are dropped, or labelled
    ``identical_repeat`` with ``keep_repeats``.  Every input row of a rejected key is
    kept, so the quarantine sees each rejected row."""
    keys = list(keys)
    values = [c for c in df.columns if c not in keys]
    nulls = df.where(any_null(keys)).withColumn(reason_col, F.lit(NULL_KEY))
    rest = df.where(~any_null(keys))
    by_key = Window.partitionBy(*keys)
    ordered = by_key.orderBy(*[F.col(c).asc_nulls_first() for c in values])
    ranked = rest.withColumn("_variant", F.dense_rank().over(ordered))
    ranked = ranked.withColumn("_variants", F.max("_variant").over(by_key))
    # Partitioned by key and variant: the key's hash partitioning already clusters it.
    copy = Window.partitionBy(*keys, "_variant").orderBy(F.lit(1))
    ranked = ranked.withColumn("_copy", F.row_number().over(copy))
    reason = (
        F.when(F.col("_variants") > 1, F.lit(CONFLICTING_KEY))
        .when(F.col("_copy") > 1, F.lit(IDENTICAL_REPEAT))
        .cast("string")
    )
    labelled = ranked.select(*df.columns, reason.alias(reason_col))
    if not keep_repeats:
        labelled = labelled.where(F.col(reason_col).isNull() | (F.col(reason_col) != IDENTICAL_REPEAT))
    return labelled.unionByName(nulls)


def split_rejects(labelled: DataFrame, reason_col: str = "reject_reason"):
    """(rows to write without the label column, rejected rows with it)."""
    good = labelled.where(F.col(reason_col).isNull()).drop(reason_col)
    bad = labelled.where(F.col(reason_col).isin(*REJECTED))
    return good, bad
