"""Size checks that guard broadcast joins."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# One row per recording carries a key, a label and up to 17 doubles, so this many rows stay under
# about 50 megabytes as a broadcast hash relation.
DEFAULT_BROADCAST_ROWS = 200_000


def bounded_row_count(df: DataFrame, max_rows: int) -> int | None:
    """Row count of ``df`` if it has at most ``max_rows`` rows, else None.

    Counts at most ``max_rows + 1`` rows, so the check stays cheap on a large input.
    Only call it on inputs that are small to compute (listings, lookups), never on a
    side that needs a pass over the samples.
    """
    n = df.limit(max_rows + 1).count()
    return n if n <= max_rows else None


def broadcast_if_bounded(df: DataFrame, max_rows: int, what: str) -> DataFrame:
    """Hint ``df`` for broadcast only after proving it has at most ``max_rows`` rows.

    Beyond the bound the plan falls back to a shuffle join, where adaptive execution
    splits skewed keys.
    """
    if bounded_row_count(df, max_rows) is not None:
        return F.broadcast(df)
    log.warning("%s has more than %d rows; using a shuffle join instead of a broadcast", what, max_rows)
    return df
