"""Reading headerless text and CSV files as they are delivered.

``read_numbered_lines`` numbers the lines of each file from 1 without
reading a file in one task: lines are split on line feeds only (a carriage
return stays in the line), each file split keeps its lines in order, and a
small table with one row per split gives every split its starting line
number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import schemas
from ..config import ensure_checkpoint_dir
from ..functions import csvtext as C

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(file_name, line_no, line)`` for every line of the text files under ``path``."""
    ensure_checkpoint_dir(spark)
    raw = (
        spark.read.option("lineSep", "\n").text(path)
        .select(
            F.col("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().alias("_rowid"),
            F.col("value").alias("line"),
        )
        .checkpoint(eager=True)
    )
    in_part = F.col("_rowid") - F.shiftleft(F.col("_part").cast("long"), _ROW_BITS)
    splits = raw.groupBy("file_name", "_block").agg(
        F.min(in_part).alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("file_name", "_block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    numbered = raw.join(offsets, ["file_name", "_block"]).select(
        "file_name",
        (F.col("_before") + in_part - F.col("_first") + F.lit(1)).alias("line_no"),
        "line",
    )
    return numbered


def read_stock_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headerless ``product_id,location,quantity`` files with their declared types."""
    schema = "product_id string, location string, quantity int"
    return spark.read.schema(schema).option("header", False).option("mode", "PERMISSIVE").csv(path)


def read_stock_records(spark: SparkSession, path: str) -> DataFrame:
    """Stock files with each record as it stands and its place: ``file_name``, ``block``, ``row``.

    Places ascend in a file but have gaps, so no pass over the lines is needed to
    number them. A field that does not parse is null, as are all if their number is wrong.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"), F.col("value").alias("record"),
    )
    body = C.drop_trailing_cr(F.col("record"))
    raw = F.when(body.rlike(C.csv_line_pattern(3)), C.split_fields(body))
    field = lambda i: C.decode_field(F.get(F.col("raw"), i))
    return lines.filter(~C.is_blank(body)).withColumn("raw", raw).select(
        "file_name", "block", "row", "record", field(0).alias("product_id"), field(1).alias("location"),
        F.when(field(2).rlike(C.INTEGER_TEXT), field(2)).try_cast("int").alias("quantity"),
    )


def read_product_update_files(spark: SparkSession, path: str) -> DataFrame:
    """Product update files as the ``product_lines`` table: one numbered row per line."""
    return read_numbered_lines(spark, path).select(*[f.name for f in schemas.PRODUCT_LINES.fields])
