"""Joins against small dimension tables, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) that is shipped whole to every task.  Daily
# weather holds one row per calendar day, far below this.
BROADCAST_MAX_ROWS = 2_000_000


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    on,
    how: str = "inner",
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """``fact.join(dim, on, how)``, broadcasting ``dim`` only when it is small.

    The dimension is counted first; above ``max_broadcast_rows`` the join is
    left to a shuffle join (adaptive execution may still switch it).
    """
    if dim.count() <= max_broadcast_rows:
        dim = F.broadcast(dim)
    return fact.join(dim, on, how)
