"""Approximate distinct counts that are exact for small groups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def approx_distinct(col: str, log_entries: int = 14) -> Column:
    """Aggregate: estimated number of distinct non-NULL values of ``col``.

    A theta sketch keeps the hashes of up to 2 ** ``log_entries`` values, so the
    count is exact up to that many and off by about 0.8 % beyond (by default).
    Its size is bounded whatever the group, it is combined before the shuffle,
    and other aggregates can be taken in the same pass.
    """
    return F.coalesce(
        F.theta_sketch_estimate(F.theta_sketch_agg(col, log_entries)), F.lit(0)
    ).cast("bigint")
