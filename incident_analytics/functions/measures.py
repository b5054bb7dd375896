"""Severity label and the shared report measures.

Percentages and fractions are rounded half away from zero on exact integer
arithmetic (no floating-point or intermediate decimal rounding), so 23 of 160
gives 14.38 and 201 of 20,000 gives 1.01.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def severity_label(deaths: Column, injuries: Column) -> Column:
    """1 (serious) when anyone died or at least three people were injured, else 0."""
    return F.when((deaths > 0) | (injuries >= 3), F.lit(1)).otherwise(F.lit(0))


def serious_count(severity: str = "severity") -> Column:
    """Aggregate: rows whose label is 1 (null labels are not serious)."""
    return F.count_if(F.col(severity) == 1)


def _half_up_ratio(num: str, den: str, scale: int) -> Column:
    # (2 * 10^scale * num + den) div (2 * den) is round-half-up of
    # 10^scale * num / den for non-negative counts, in exact integer arithmetic.
    f = 10**scale
    q = F.expr(f"(CAST({2 * f} AS BIGINT) * `{num}` + `{den}`) div (2 * `{den}`)")
    return F.when(F.col(den) > 0, q.cast("double") / F.lit(float(f)))


def pct_half_up(num: str, den: str) -> Column:
    """100 x num / den rounded half up to 2 places; null when den is 0."""
    f = 10**4
    q = F.expr(f"(CAST({2 * f} AS BIGINT) * `{num}` + `{den}`) div (2 * `{den}`)")
    return F.when(F.col(den) > 0, q.cast("double") / F.lit(100.0))


def fraction_half_up(num: str, den: str, places: int = 3) -> Column:
    """num / den rounded half up to ``places``; null when den is 0."""
    return _half_up_ratio(num, den, places)
