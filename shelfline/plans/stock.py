"""Stock jobs: load snapshots into current stock, quarantine bad rows, export,
generate, look up, refresh the catalog's stocked locations, and join search
hits to stock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import new_run_dir, table_root
from ..operators import stock as ST
from ..operators.generate import generate_products
from ..sources.sinks import publish_table
from ..sources.tables import read_table
from .search import LIGHT_HITS_SQL, light_hits

LOOKUP_PRODUCT = "92ec0005-d62a-11e7-8a11-3b7e91c04d25"


def stock_load(spark: SparkSession, root: str) -> DataFrame:
    """Current quantity per product and location; invalid rows quarantined; stored sorted by key."""
    rows = read_table(spark, root, "stock_levels")
    publish_table(ST.rejected_stock(rows), table_root(spark, "stock_quarantine"))
    version = publish_table(ST.current_stock(rows), table_root(spark, "stock"), sort_by=ST.STOCK_KEY)
    return spark.read.parquet(version)


def current_stock(spark: SparkSession, root: str) -> DataFrame:
    """Current stock computed from the snapshots (not stored)."""
    return ST.current_stock(read_table(spark, root, "stock_levels"))


def stock_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Stock rows rejected by the load: null or negative quantity, or a malformed location."""
    return ST.rejected_stock(read_table(spark, root, "stock_levels"))


def stock_csv_lines(stock: DataFrame) -> DataFrame:
    """Each stock row with its headerless CSV line."""
    return stock.select(
        "product_id",
        "location",
        F.concat_ws(",", "product_id", "location", F.col("quantity").cast("string")).alias("line"),
    )


def stock_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Current stock as headerless ``product_id,location,quantity`` lines."""
    lines = stock_csv_lines(current_stock(spark, root))
    lines.select("line").write.text(new_run_dir(spark, "stock_csv_export"))
    return lines


def stock_generate(spark: SparkSession, root: str, seed: int = 42, locations: int = 100) -> DataFrame:
    """A repeatable random quantity for every catalog product at every location."""
    return ST.generate_stock(read_table(spark, root, "product").select("product_id"), seed, locations)


def product_generate(spark: SparkSession, root: str, seed: int = 42, locations: int = 100) -> DataFrame:
    """A synthetic catalog as large as the stored one, repeatable for a seed."""
    keys = read_table(spark, root, "product").select(F.col("product_id").alias("id"))
    return generate_products(keys, seed, locations)


def stock_for_product(spark: SparkSession, root: str, product_id: str = LOOKUP_PRODUCT) -> DataFrame:
    """One product's current stock at every location."""
    rows = read_table(spark, root, "stock_levels").filter(F.col("product_id") == product_id)
    return ST.current_stock(rows).select("location", "quantity", "updated_at")


def stock_location_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Each catalog product's stocked locations, recomputed from current stock."""
    return ST.locations_with_stock(read_table(spark, root, "product"), current_stock(spark, root))


def search_hits_in_stock(spark: SparkSession, root: str) -> DataFrame:
    """Where the ``light`` hits can be bought: their current stock rows with quantity > 0."""
    hits = light_hits(spark, root).select("product_id", "name")
    # Only the hits' snapshots are reduced to current stock; the reduction is per product,
    # so restricting it to the hit products first gives the same rows.
    rows = read_table(spark, root, "stock_levels").join(hits.select("product_id"), "product_id", "left_semi")
    stock = ST.current_stock(rows).filter(F.col("quantity") > 0)
    return hits.join(stock, "product_id").select("product_id", "name", "location", "quantity")


# Expected results as DuckDB SQL, over views named like the tables.
_VALID_STOCK = r"""
SELECT * FROM stock_levels
WHERE quantity IS NOT NULL AND quantity >= 0 AND regexp_full_match(location, 'local([0-9]|[1-9][0-9])')
"""
CURRENT_STOCK_SQL = f"""
SELECT product_id, location, quantity, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id, location ORDER BY updated_at DESC, quantity DESC) AS rn
  FROM ({_VALID_STOCK}) v) t WHERE rn = 1
"""
STOCK_QUARANTINE_SQL = r"""
SELECT * FROM stock_levels
WHERE NOT coalesce(quantity >= 0 AND regexp_full_match(location, 'local([0-9]|[1-9][0-9])'), false)
"""
STOCK_CSV_EXPORT_SQL = f"""
SELECT product_id, location, product_id || ',' || location || ',' || quantity::VARCHAR AS line
FROM ({CURRENT_STOCK_SQL}) s
"""
STOCK_FOR_PRODUCT_SQL = f"""
SELECT location, quantity, updated_at FROM ({CURRENT_STOCK_SQL}) s WHERE product_id = '{LOOKUP_PRODUCT}'
"""
STOCK_LOCATION_REFRESH_SQL = f"""
SELECT p.product_id, coalesce(list_sort(s.locs), []) AS location_with_stock
FROM product p LEFT JOIN (
  SELECT product_id, list(DISTINCT location) AS locs FROM ({CURRENT_STOCK_SQL}) c WHERE quantity > 0 GROUP BY product_id
) s USING (product_id)
"""
HITS_IN_STOCK_SQL = f"""
SELECT h.product_id, h.name, s.location, s.quantity
FROM ({LIGHT_HITS_SQL}) h JOIN ({CURRENT_STOCK_SQL}) s USING (product_id) WHERE s.quantity > 0
"""
