"""CSV exports with quoted line breaks, read in pieces of any size."""

from __future__ import annotations

import csv

import pytest

from incident_analytics.operators.ordering import with_position
from incident_analytics.sources import csv_files
from incident_analytics.sources.csv_files import read_raw_csv

# Made-up fields with everything that CSV has to quote.
FIELDS = ["plain", " padded  ", "00123", "", 'say "so"', "a,b", "two\nlines", '"\n"\n\n,"', "\ttab", "é\r\nü", "  "]


@pytest.mark.parametrize("piece", ["100", "1000", "128m"])
def test_rows_survive_any_split(spark, tmp_path, piece):
    rows = [[str(i), FIELDS[i % 11], FIELDS[i * 7 % 11], FIELDS[i * i % 11]] for i in range(400)]
    for part in range(2):
        with open(tmp_path / f"part-{part}.csv", "w", newline="", encoding="utf-8") as file:
            writer = csv.writer(file, lineterminator="\r\n" if part else "\n")
            writer.writerows([["ID", "A b", "a B", "last\nname"], *rows[part * 200 : part * 200 + 200]])
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", piece)
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        table = read_raw_csv(spark, str(tmp_path))
        assert table.columns == ["src_order", "ID", "A b", "a B", "last\nname"]
        got = [list(r)[1:] for r in sorted(table.collect())]
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert got == [[f or None for f in row] for row in rows]


def test_line_breaks_are_looked_for_without_reading_the_text_again(spark, tmp_path, monkeypatch):
    """Made-up rows, one with a line break."""
    (tmp_path / "a.csv").write_text('ID,A\n1,x\n2,"y\nz"\n3,""\n')
    plans = []

    def planned(lines, order):
        plans.append(lines._jdf.queryExecution().executedPlan().toString())
        return with_position(lines, order)

    monkeypatch.setattr(csv_files, "with_position", planned)
    assert [tuple(r)[1:] for r in sorted(read_raw_csv(spark, str(tmp_path)).collect())] == [
        ("1", "x"),
        ("2", "y\nz"),
        ("3", None),
    ]
    assert len(plans) == 1 and "EqualTo(odd,1)" in plans[0] and "text:string" not in plans[0]
