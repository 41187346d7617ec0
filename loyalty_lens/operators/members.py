"""Member-level operators over the member extract."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyalty_lens.schemas import KEY


def latest_lines(members: DataFrame, key: str = KEY, order: str = "extracted_at", columns: list[str] | None = None) -> DataFrame:
    """Each member's line with the greatest ``order`` value: one row per distinct key.

    One hash aggregate: the maximum of a struct that leads with ``order``.
    Lines that share a key and ``order`` are identical, so the pick is unique
    and does not depend on partitioning. ``columns`` limits what is read and
    shuffled to the key, ``order`` and these columns.
    """
    if columns is not None:
        members = members.select(key, order, *[c for c in columns if c not in (key, order)])
    others = [c for c in members.columns if c not in (key, order)]
    latest = F.max(F.struct(F.col(order), *[F.col(c) for c in others])).alias("_latest")
    return members.groupBy(key).agg(latest).select(
        key, *[F.col(f"_latest.{c}").alias(c) for c in members.columns if c != key]
    )
