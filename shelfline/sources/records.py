"""CSV records that may span several lines.

A line break inside a quoted field belongs to the field, so a record ends with
the first line that closes all its quotes. Only lines with an odd number of
quotes open or close a field across lines; they are numbered per file and
paired up, which needs no pass over a file in order.

One stray quote would shift all later pairs of its file. So a file whose pairs
do not all give valid records is damaged, and is paired anew: a line that starts
like a record with the next odd line if that one does not. What is still invalid
is taken line by line. The good records of a damaged file are kept that way.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import new_run_dir
from ..operators.ordering import number_rows

#: A record of more lines is invalid.
MAX_LINES = 10_000


def _joined(lines: DataFrame, spans: DataFrame) -> DataFrame:
    """The lines of each span as one record that carries the number of its first line."""
    members = spans.select("file_name", "first", F.explode(F.sequence("first", "last")).alias("line_no"))
    parts = F.sort_array(F.collect_list(F.struct("line_no", "line")))
    return lines.join(members, ["file_name", "line_no"]).groupBy("file_name", "first").agg(parts.alias("parts")).select(
        "file_name", F.col("first").alias("line_no"), F.array_join("parts.line", "\n").alias("line")
    )


def assemble_records(lines: DataFrame, starts_record: Column, is_valid: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Join lines to records: ``file_name``, ``line_no`` of the first line, and ``line`` with its line breaks.

    ``starts_record`` tells whether a line looks like the start of a record. ``is_valid``
    takes records and returns the valid ones. ``lines`` are numbered from 1 in each file.
    """
    odd = lines.where(F.regexp_count("line", F.lit('"')) % 2 == 1).select("file_name", "line_no", F.coalesce(starts_record, F.lit(False)).alias("starts"))
    if odd.isEmpty():
        return lines.select("file_name", "line_no", "line")
    placed = number_rows(odd, [F.col("file_name"), F.col("line_no")], "place")
    first = placed.groupBy("file_name").agg(F.min("place").alias("first_place"))
    ranked = placed.join(first, "file_name").withColumn("pair", F.floor((F.col("place") - F.col("first_place")) / 2))
    pairs = ranked.groupBy("file_name", "pair").agg(F.min("line_no").alias("first"), F.max("line_no").alias("last"), F.count("*").alias("n"))
    whole = (F.col("n") == 2) & (F.col("last") - F.col("first") < MAX_LINES)

    # Each pair that makes a valid record; files where some do not are damaged.
    staged = new_run_dir(lines.sparkSession, "csv_records")
    spans = pairs.where(whole).select("file_name", "first", "last")
    is_valid(_joined(lines, spans)).select("file_name", F.col("line_no").alias("first"), "line").write.parquet(f"{staged}/paired")
    valid = lines.sparkSession.read.parquet(f"{staged}/paired")
    damaged = pairs.join(valid, ["file_name", "first"], "left_anti").select("file_name").distinct()

    # The odd line after each one, in the same file: its neighbour in the numbering.
    following = placed.select("file_name", (F.col("place") - 1).alias("place"), F.col("line_no").alias("last"), F.col("starts").alias("next_starts"))
    near = placed.join(damaged, "file_name", "left_semi").where("starts").join(following, ["file_name", "place"]).where(
        ~F.col("next_starts") & (F.col("last") - F.col("line_no") < MAX_LINES)
    )
    again = is_valid(_joined(lines, near.select("file_name", F.col("line_no").alias("first"), "last")))
    again.select("file_name", F.col("line_no").alias("first"), "line").write.parquet(f"{staged}/again")
    mended = lines.sparkSession.read.parquet(f"{staged}/again")

    records = valid.join(damaged, "file_name", "left_anti").unionByName(mended)
    taken = records.select("file_name", F.explode(F.sequence(F.col("first"), F.col("first") + F.regexp_count("line", F.lit("\n")))).alias("line_no"))
    single = lines.join(taken, ["file_name", "line_no"], "left_anti").select("file_name", "line_no", "line")
    return single.union(records.select("file_name", F.col("first").alias("line_no"), "line"))
