"""Ranks within groups of any size, without sorting a whole group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Ranges of the leading column that a group is cut into.
RANGES = 64


def with_rank(rows: DataFrame, groups, order, name: str = "rank", ranges: int = RANGES) -> DataFrame:
    """``rows`` with the rank within their group by ``order``, as ``rank()`` gives it.

    All ``order`` columns count downwards, NULLs last; the first is a number. Ties share a rank
    and leave a gap. Without ``groups``, all rows are one group.

    Rows with the same values are counted first, so even a tie of half the rows is one row from
    then on. These are cut into ranges of the first order column, at its quantiles. A rank is one
    more than the rows of earlier ranges and those ahead within the range; only the latter are
    sorted, each range on its own. Rows with equal values never fall into different ranges."""
    groups, order = list(groups), list(order)
    lead = F.col(f"_key._o.{order[0]}")
    key = F.struct(F.struct(F.lit(0).alias("_all"), *groups).alias("_g"), F.struct(*order).alias("_o")).alias("_key")
    keys = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    cuts = keys.groupBy(F.col("_key._g").alias("_g")).agg(F.percentile_approx(lead, [i / ranges for i in range(1, ranges)], 1000).alias("_cuts"))
    above = F.size(F.filter("_cuts", lambda cut: cut > lead))
    placed = keys.join(cuts, F.col("_key._g") == F.col("_g")).withColumn("_range", F.when(lead.isNull(), ranges).otherwise(above)).drop("_cuts")
    # one row for each range of a group
    ahead = Window.partitionBy("_g").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    earlier = placed.groupBy("_g", "_range").agg(F.sum("_n").alias("_n")).select(F.struct("_g", "_range").alias("_part"), F.coalesce(F.sum("_n").over(ahead), F.lit(0)).alias("_earlier"))
    inside = Window.partitionBy("_g", "_range").orderBy(*(F.col(f"_key._o.{c}").desc_nulls_last() for c in order)).rowsBetween(Window.unboundedPreceding, -1)
    counted = placed.select("_key", F.struct("_g", "_range").alias("_part"), F.coalesce(F.sum("_n").over(inside), F.lit(0)).alias("_inside"))
    ranks = counted.join(earlier, "_part").select("_key", (1 + F.col("_earlier") + F.col("_inside")).cast("int").alias(name))
    return rows.withColumn("_key", key).join(ranks, "_key").select(*rows.columns, name)
