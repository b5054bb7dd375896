"""CSV exports read as text, split among tasks wherever Spark likes.

A line break inside a quoted field does not end a row, so whether a line starts a row
depends on all quotes before it.  Only lines with an odd number of quotes open or close
such a field, and they take turns: the first opens, the second closes.  These few lines are
numbered along the file, and the lines between each pair are joined to one row.  All other
lines are parsed where they were read.
"""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incident_analytics.operators.joins import join_dimension
from incident_analytics.operators.ordering import with_position
from incident_analytics.session import fresh_folder


def _numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """All lines (line, text, odd, first) numbered from 0 in the order of the files' paths;
    ``odd`` is 1 for an odd number of quotes, and ``first`` marks the first line of a file."""
    quotes = F.length("value") - F.length(F.replace(F.col("value"), F.lit('"'), F.lit("")))
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("value").alias("text"),
        (quotes % 2).alias("odd"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("id"),
    )
    # Stored, because Spark may cut the files differently each time that it reads them.
    folder = fresh_folder(spark, "csv-lines")
    lines.write.parquet(folder)
    lines = spark.read.schema(lines.schema).parquet(folder)
    # One row for each piece of a file that a task reads, about 128 MB.
    pieces = lines.groupBy("file", "start").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("lines"))
    before = Window.orderBy("file", "start").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select("file", "start", "first_id", F.coalesce(F.sum("lines").over(before), F.lit(0)).alias("before"))
    place = F.col("id") - F.col("first_id")
    return join_dimension(lines, pieces.checkpoint(), ["file", "start"]).select(
        (F.col("before") + place).alias("line"), "text", "odd", ((F.col("start") == 0) & (place == 0)).alias("first")
    )


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """A header CSV export, or a folder of such files, with every field as text, and
    ``src_order``, which rises with the row's place in the files.

    Doubled quotes and line breaks in quoted fields are kept as they are, and so are
    blanks and leading zeros; empty fields are null.  All files have the same header."""
    lines = _numbered_lines(spark, path)
    # Stored with the lines, ``odd`` lets Parquet skip the parts of the file without such lines.
    turns = with_position(lines.where("odd = 1").select("line"), [F.col("line")])
    broken = turns.groupBy(F.floor((F.col("position") + 1) / 2).alias("n")).agg(
        F.min("line").alias("row"), F.max("line").alias("last")
    )
    parts = broken.select("row", F.explode(F.sequence("row", "last")).alias("line")).checkpoint()
    joined = join_dimension(lines, parts, "line").groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("line", "text"))).alias("lines"), F.bool_or("first").alias("first")
    )
    text = F.array_join(F.transform("lines", lambda part: part["text"]), "\n")
    rows = join_dimension(lines, parts, "line", "left_anti").select("line", "text", "first")
    rows = rows.union(joined.select("row", text, "first")).withColumn("text", F.regexp_replace("text", r"\r$", ""))

    header = rows.where("first").orderBy("line").select("text").first()
    if header is None:
        raise ValueError(f"no header line in {path}")
    names = next(csv.reader([header.text.removeprefix("\ufeff")]))
    schema = ", ".join(f"c{i} STRING" for i in range(len(names)))
    options = {"escape": '"', "multiLine": "true", "mode": "PERMISSIVE"}
    fields = rows.where("NOT first AND text != ''").select(
        F.col("line").alias("src_order"), F.from_csv("text", schema, options).alias("fields")
    )
    # Names are set by place, since a header may have names that differ only in case.
    return fields.select("src_order", "fields.*").toDF("src_order", *names)
