"""Exact-size, repeatable sample without replacement.

Each row gets a pseudo-random 64-bit priority ``xxhash64(seed, key)``; the
sample is the ``n`` rows of smallest (priority, key), which makes every subset
of size ``n`` equally likely and the same input and seed give the same rows.
The n-th smallest priority is found without sorting everything into one task:
a histogram of the top 16 bits (at most 65,536 counts reach the driver) picks
the bucket that holds the boundary, the next pass narrows it to the next
16 bits, and once the boundary bucket is small its rows are ranked exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BITS = 16
_EXACT_BELOW = 200_000


def _priority(key: str, seed: int):
    return F.xxhash64(F.lit(seed), F.col(key))


def exact_sample(df: DataFrame, n: int, key: str, seed: int = 0) -> DataFrame:
    """``df`` itself when it has at most ``n`` rows, else exactly ``n`` of its
    rows drawn uniformly without replacement.  ``key`` must be unique."""
    total = df.count()
    if total <= n:
        return df
    keyed = df.withColumn("_prio", _priority(key, seed)).checkpoint(eager=True)
    need = n
    prefix_val = None
    shift = 64
    while True:
        shift -= _BITS
        if prefix_val is None:
            scope = keyed
            bucket = F.shiftright("_prio", shift)
        else:
            scope = keyed.where(F.shiftright("_prio", shift + _BITS) == F.lit(prefix_val))
            bucket = F.shiftright("_prio", shift).bitwiseAND(F.lit((1 << _BITS) - 1))
        hist = sorted(
            (r["b"], r["c"])
            for r in scope.groupBy(bucket.alias("b")).agg(F.count(F.lit(1)).alias("c")).collect()
        )
        below = 0
        for b, c in hist:
            if below + c >= need:
                break
            below += c
        need -= below
        prefix_val = b if prefix_val is None else (prefix_val << _BITS) + b
        if c <= _EXACT_BELOW or shift == 0:
            break
    boundary_rows = keyed.where(F.shiftright("_prio", shift) == F.lit(prefix_val))
    last = (
        boundary_rows.select("_prio", key)
        .orderBy("_prio", key)
        .limit(need)
        .agg(F.max(F.struct("_prio", key)).alias("m"))
        .collect()[0]["m"]
    )
    last_prio, last_key = last[0], last[1]
    chosen = (F.col("_prio") < F.lit(last_prio)) | (
        (F.col("_prio") == F.lit(last_prio)) & (F.col(key) <= F.lit(last_key))
    )
    return keyed.where(chosen).drop("_prio")
