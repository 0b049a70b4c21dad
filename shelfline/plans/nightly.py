"""The nightly refresh of everything the storefront reads about products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import schemas
from ..config import new_run_dir, table_root
from ..operators import stock as ST
from ..operators.reviews import current_reviews, rating_summary
from ..sources.sinks import publish_table
from ..sources.tables import read_table
from . import catalog
from .index import publish_search_tables


def refreshed_catalog(products: DataFrame, reviews: DataFrame, stock: DataFrame) -> DataFrame:
    """``products`` with rating count and average from current reviews and the locations of current stock.

    A product without rated reviews gets 0 and null, one without stock an empty list.
    """
    derived = rating_summary(products, reviews).join(ST.locations_with_stock(products, stock), "product_id")
    kept = products.drop("rating_count", "avg_rating", "location_with_stock")
    return kept.join(derived, "product_id").select(*schemas.PRODUCT_COLUMNS)


def nightly_shop_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Apply the update files to the catalog, refresh its ratings and stock locations, and rebuild postings and dictionary.

    Invalid update lines and stock rows go to quarantine. Each table stays readable as it was until its new version is complete.
    """
    updates = catalog.parsed_rows(spark, catalog.load_product_lines(spark, root))
    updated = new_run_dir(spark, "nightly_catalog")  # read three times below
    catalog.upserted_catalog(read_table(spark, root, "product"), updates).write.parquet(updated)
    levels = read_table(spark, root, "stock_levels")
    publish_table(ST.rejected_stock(levels), table_root(spark, "stock_quarantine"))
    products = refreshed_catalog(
        spark.read.schema(schemas.PRODUCT).parquet(updated), current_reviews(read_table(spark, root, "reviews")), ST.current_stock(levels)
    )
    version = publish_table(products, table_root(spark, "catalog"), sort_by=["product_id"])
    stored = spark.read.schema(schemas.PRODUCT).parquet(version)
    publish_search_tables(spark, stored)
    return stored
