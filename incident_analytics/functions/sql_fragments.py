"""DuckDB SQL fragments that restate the parsing rules of this package.

They let the tests state expected results independently of Spark: each
fragment is the SQL form of one column helper (null tokens, dates, times,
numbers, counts)."""

from __future__ import annotations

from incident_analytics.functions.text import NULL_TOKENS

TOKENS = "(" + ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS) + ")"


def tok(c: str) -> str:
    """``c``, or NULL when it is a null token."""
    return f"(CASE WHEN {c} IN {TOKENS} THEN NULL ELSE {c} END)"


def date_of(c: str) -> str:
    """DATE of raw date text (cut at the first space or T), else NULL."""
    t = f"split_part(regexp_replace({tok(c)}, 'T', ' '), ' ', 1)"
    return (
        f"(CASE WHEN regexp_full_match({t}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') "
        f"THEN CAST(try_strptime({t}, '%m/%d/%Y') AS DATE) "
        f"WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') "
        f"THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) END)"
    )


def datetime_of(date_sql: str, time_col: str) -> str:
    """TIMESTAMP of a date plus raw time-of-day text, else NULL."""
    t = f"regexp_replace({tok(time_col)}, '^\\s+|\\s+$', '', 'g')"
    pat = "'^(\\d{1,2}):(\\d{2})(:(\\d{2}))?$'"
    h = f"CAST(regexp_extract({t}, {pat}, 1) AS INTEGER)"
    m = f"CAST(regexp_extract({t}, {pat}, 2) AS INTEGER)"
    s = f"coalesce(TRY_CAST(regexp_extract({t}, {pat}, 4) AS INTEGER), 0)"
    return (
        f"(CASE WHEN {date_sql} IS NOT NULL AND regexp_matches({t}, {pat}) "
        f"AND {h} <= 23 AND {m} <= 59 AND {s} <= 59 "
        f"THEN make_timestamp(year({date_sql}), month({date_sql}), day({date_sql}), {h}, {m}, {s}) END)"
    )


def number_of(c: str) -> str:
    """DOUBLE of finite decimal text, else NULL."""
    v = tok(c)
    return (
        f"(CASE WHEN regexp_full_match({v}, '\\s*[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?\\s*') "
        f"THEN TRY_CAST(trim({v}) AS DOUBLE) END)"
    )


def count_of(c: str) -> str:
    """INTEGER of a whole-number count, 0 when missing (bad text gives NULL here)."""
    v = tok(c)
    return (
        f"(CASE WHEN {v} IS NULL THEN 0 "
        f"WHEN regexp_full_match({v}, '\\s*([+-]?\\d+)(\\.0*)?\\s*') "
        f"THEN CAST(regexp_extract({v}, '^\\s*([+-]?\\d+)', 1) AS INTEGER) END)"
    )
