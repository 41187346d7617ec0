"""The member-to-activity join and the per-key pre-aggregates built around it.

The activity table is skewed: a pooled corporate account can own a large
share of all rows. A left outer join cannot have its non-preserved side
split by adaptive execution, so the left join is written as the union of

* an inner join, whose skewed activity partitions adaptive execution may
  split. It is a hash join on the member lines: a merge join would sort all
  rows of the pooled account in one task, and hold them in memory; and
* the member lines that no activity row carries, found with an anti join
  against the distinct activity keys (a partial aggregate collapses the hot
  key before the shuffle). It is a hash join, too: it holds only these keys,
  and no member line is sorted.

Analyses that use activity only as a weight or a per-member total do not
need the row-level join at all: they join per-key aggregates, which have at
most one row per key on each side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyalty_lens.schemas import KEY


def activity_keys(activity: DataFrame, key: str = KEY) -> DataFrame:
    """The distinct non-null keys of the activity rows."""
    return activity.select(key).where(F.col(key).isNotNull()).distinct()


def matched_activity(members: DataFrame, activity: DataFrame, key: str = KEY) -> DataFrame:
    """The inner part of ``member_activity``: only pairs with a matching activity row."""
    member_cols = [c for c in members.columns if c != key]
    activity_cols = [c for c in activity.columns if c != key]
    return activity.join(members.hint("shuffle_hash"), key, "inner").select(key, *member_cols, *activity_cols)


def member_activity(members: DataFrame, activity: DataFrame, key: str = KEY) -> DataFrame:
    """Left outer equi-join of member lines to activity rows on ``key``.

    One row per matching pair, plus one NULL-padded row per member line
    without activity. The key comes first, then the member columns, then the
    activity columns. NULL keys never match and repeated keys multiply rows.
    """
    member_cols = [c for c in members.columns if c != key]
    activity_fields = [f for f in activity.schema.fields if f.name != key]
    unmatched = members.join(activity_keys(activity, key).hint("shuffle_hash"), key, "left_anti").select(
        key,
        *member_cols,
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in activity_fields],
    )
    return matched_activity(members, activity, key).unionByName(unmatched)


def activity_counts(activity: DataFrame, key: str = KEY, name: str = "activity_rows") -> DataFrame:
    """Number of activity rows per non-null key (map-side combined, so skew-safe)."""
    return activity.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))


def member_line_counts(members: DataFrame, key: str = KEY, name: str = "member_lines") -> DataFrame:
    """Number of member lines per key."""
    return members.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def with_join_weight(members: DataFrame, activity: DataFrame, key: str = KEY, name: str = "weight") -> DataFrame:
    """Each member line with the number of rows it contributes to ``member_activity``.

    That is its number of activity rows, or 1 when it has none. Grouping
    member lines and summing ``value * weight`` gives exactly what grouping
    the joined rows gives, without shuffling a single activity row per pair.
    """
    counts = activity_counts(activity, key, "_rows")
    return (
        members.join(counts, key, "left")
        .withColumn(name, F.greatest(F.coalesce(F.col("_rows"), F.lit(0)), F.lit(1)).cast("bigint"))
        .drop("_rows")
    )
