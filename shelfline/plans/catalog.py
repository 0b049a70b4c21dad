"""Catalog jobs: load weekly product update files, apply them to the catalog,
export the catalog as CSV, and refresh catalog columns derived from stock and
reviews.

Jobs that store a table write it under the session's shared folder and return
the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import schemas
from ..config import new_run_dir, table_root
from ..operators.upsert import latest_by_key, upsert
from ..sources import product_csv
from ..sources.sinks import publish_table
from ..sources.tables import read_table


def load_product_lines(spark: SparkSession, root: str) -> tuple[str, str]:
    """Parse the update files under ``root``; publish typed rows and a quarantine table.

    Returns their version folders.
    """
    return publish_classified(spark, product_csv.classify_lines(read_table(spark, root, "product_lines")))


def publish_classified(spark: SparkSession, classified: DataFrame) -> tuple[str, str]:
    """Publish the typed rows and the quarantine of classified lines.

    Every line is classified once into a staging folder partitioned by
    status; the typed rows and the quarantined lines are then published as
    two tables from its pruned partitions. Returns their version folders.
    """
    staging = new_run_dir(spark, "product_update_staging")
    product_csv.write_classified(classified, staging)
    staged = spark.read.parquet(staging)
    key = ["file_name", "line_no"]
    parsed = publish_table(
        product_csv.parsed_products(staged.filter(F.col("status") == "valid")),
        table_root(spark, "product_updates"), sort_by=key, global_sort=False,
    )
    quarantine = publish_table(
        product_csv.quarantined_lines(staged.filter(F.col("status") == "invalid")),
        table_root(spark, "product_update_quarantine"), sort_by=key, global_sort=False,
    )
    return parsed, quarantine


def parsed_rows(spark: SparkSession, loaded: tuple[str, str]) -> DataFrame:
    """Typed product rows of the valid lines of a load."""
    return spark.read.parquet(loaded[0])


def quarantine_rows(spark: SparkSession, loaded: tuple[str, str]) -> DataFrame:
    """Invalid lines of a load, exactly as received."""
    return spark.read.parquet(loaded[1])


def product_csv_load(spark: SparkSession, root: str) -> DataFrame:
    """Typed product rows parsed from the update files, one per valid line."""
    return parsed_rows(spark, load_product_lines(spark, root))


def product_csv_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Update lines that fail validation, kept exactly as stored."""
    return quarantine_rows(spark, load_product_lines(spark, root))


def upserted_catalog(products: DataFrame, parsed_lines: DataFrame) -> DataFrame:
    """The catalog after applying parsed update lines in (file_name, line_no) order."""
    return upsert(products, parsed_lines, ["product_id"], ["file_name", "line_no"])


def product_catalog_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Apply the update files to the catalog by product id and publish the new catalog."""
    updates = parsed_rows(spark, load_product_lines(spark, root))
    catalog = upserted_catalog(read_table(spark, root, "product"), updates)
    version = publish_table(catalog, table_root(spark, "catalog"), sort_by=["product_id"])
    return spark.read.schema(schemas.PRODUCT).parquet(version)


def versions(rows: DataFrame) -> DataFrame:
    """Each product's versions from rows of product columns and ``valid_from``, the file that brought them.

    A row without ``valid_from`` is the first. Rows equal to the one before are no
    new version. ``valid_to`` is the file of the next version, null for the current one. A
    product has at most one row per file, so its versions are few.
    """
    by_file = Window.partitionBy("product_id").orderBy(F.col("valid_from").asc_nulls_first())
    state = F.struct(*schemas.PRODUCT_COLUMNS)
    changed = rows.withColumn("same", F.lag(state).over(by_file).eqNullSafe(state)).filter(~F.col("same")).drop("same")
    return changed.withColumn("valid_to", F.lead("valid_from").over(by_file)).select(*schemas.PRODUCT_COLUMNS, "valid_from", "valid_to")


def add_versions(history: DataFrame, parsed_lines: DataFrame) -> DataFrame:
    """The history after later files: of several lines for a product in one file the last counts."""
    last = latest_by_key(parsed_lines, ["product_id", "file_name"], ["line_no"])
    return versions(history.drop("valid_to").unionByName(last.drop("line_no").withColumnRenamed("file_name", "valid_from")))


def product_history(spark: SparkSession, root: str) -> DataFrame:
    """Store every version of every product, with the update file that brought it and the one that replaced it."""
    first = read_table(spark, root, "product").withColumn("valid_from", F.lit(None).cast("string")).withColumn("valid_to", F.col("valid_from"))
    history = add_versions(first, parsed_rows(spark, load_product_lines(spark, root)))
    return spark.read.parquet(publish_table(history, table_root(spark, "product_history"), sort_by=["product_id", "valid_from"]))


def product_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """The catalog as headerless CSV lines that the update-file loader reads back."""
    lines = product_csv.product_lines_csv(read_table(spark, root, "product"))
    out = new_run_dir(spark, "product_csv_export")
    lines.select("line").write.text(out)
    return lines
