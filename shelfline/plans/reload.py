"""Reloading the whole shop from CSV files.

Catalog and stock are replaced by what the files hold, and nothing else: each
table's new version is complete before it becomes current. Then the search
postings and the autocomplete dictionary are rebuilt from the new catalog.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..config import new_run_dir, table_root
from ..operators import stock as ST
from ..operators.upsert import latest_by_key
from ..sources import product_csv
from ..sources.sinks import publish_table
from ..sources.tables import read_table
from ..sources.text_files import read_numbered_lines, read_stock_records
from .catalog import publish_classified
from .index import publish_search_tables
from .stock import CURRENT_STOCK_SQL, current_stock, stock_csv_lines


@dataclass(frozen=True)
class ShopFiles:
    """Folders of headerless CSV files: the catalog in product column order, and ``product_id,location,quantity``."""

    catalog: str
    stock: str


def export_shop(products: DataFrame, stock: DataFrame, folder: str) -> ShopFiles:
    """Write the catalog and the current stock as CSV files under ``folder``."""
    files = ShopFiles(f"{folder}/catalog", f"{folder}/stock")
    product_csv.product_lines_csv(products).select("line").write.text(files.catalog)
    stock_csv_lines(stock).select("line").write.text(files.stock)
    return files


def reload_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Replace the catalog by the records of the files under ``path``.

    The last record of a product counts, by file name and line. Invalid records go
    to quarantine with the number of their first line.
    """
    records = product_csv.product_records(read_numbered_lines(spark, path))
    parsed, _ = publish_classified(spark, product_csv.classify_lines(records))
    rows = latest_by_key(spark.read.parquet(parsed), ["product_id"], ["file_name", "line_no"])
    version = publish_table(rows.select(*schemas.PRODUCT_COLUMNS), table_root(spark, "catalog"), sort_by=["product_id"])
    return spark.read.schema(schemas.PRODUCT).parquet(version)


def reload_stock(spark: SparkSession, path: str) -> DataFrame:
    """Replace the stock table by the records of the files under ``path``, whether or not the catalog has the product.

    The last record of a product and location counts. Records that do not parse, or
    whose quantity or location is not valid, go to quarantine as they are.
    """
    records = read_stock_records(spark, path)
    publish_table(
        records.filter(~ST.stock_row_is_valid()).select("file_name", "record"), table_root(spark, "stock_file_quarantine")
    )
    rows = latest_by_key(ST.valid_stock(records).drop("record"), ST.STOCK_KEY, ["file_name", "block", "row"])
    version = publish_table(rows.select(*ST.STOCK_KEY, "quantity"), table_root(spark, "reloaded_stock"), sort_by=ST.STOCK_KEY)
    return spark.read.parquet(version)


def reload_shop(spark: SparkSession, files: ShopFiles) -> DataFrame:
    """Load catalog and stock from ``files`` alone and rebuild what searches and autocomplete read.

    Returns the new catalog with ``stock_quantity``, each product's loaded quantity over all locations.
    """
    catalog = reload_catalog(spark, files.catalog)
    stock = reload_stock(spark, files.stock)
    publish_search_tables(spark, catalog)
    loaded = stock.groupBy("product_id").agg(F.sum("quantity").alias("stock_quantity"))
    return catalog.join(loaded, "product_id", "left").select(
        *schemas.PRODUCT_COLUMNS, F.coalesce("stock_quantity", F.lit(0).cast("long")).alias("stock_quantity")
    )


def store_reload(spark: SparkSession, root: str) -> DataFrame:
    """Write catalog and stock to CSV files and load the whole shop anew from these."""
    files = export_shop(read_table(spark, root, "product"), current_stock(spark, root), new_run_dir(spark, "shop_files"))
    return reload_shop(spark, files)


# Expected result as DuckDB SQL, over views named like the tables.
STORE_RELOAD_SQL = f"""
SELECT p.*, coalesce(s.quantity, 0)::BIGINT AS stock_quantity
FROM product p LEFT JOIN (
  SELECT product_id, sum(quantity) AS quantity FROM ({CURRENT_STOCK_SQL}) c GROUP BY product_id
) s USING (product_id)
"""
