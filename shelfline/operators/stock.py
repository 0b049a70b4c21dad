"""Stock per product and location: validation, current snapshot, generation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .upsert import latest_by_key

# A location is `local` followed by 0-99 without leading zeros, exactly.
LOCATION_PATTERN = r"^local(?:[0-9]|[1-9][0-9])\z"
STOCK_KEY = ["product_id", "location"]


def stock_row_is_valid() -> Column:
    """Quantity present and non-negative, location well formed; null-safe."""
    ok = (F.col("quantity") >= 0) & F.col("location").rlike(LOCATION_PATTERN)
    return F.coalesce(ok, F.lit(False))


def valid_stock(rows: DataFrame) -> DataFrame:
    return rows.filter(stock_row_is_valid())


def rejected_stock(rows: DataFrame) -> DataFrame:
    """Rows that fail validation, every copy kept."""
    return rows.filter(~stock_row_is_valid())


def current_stock(rows: DataFrame) -> DataFrame:
    """One row per (product_id, location): the latest valid snapshot, ties to the greatest quantity."""
    valid = valid_stock(rows).select("product_id", "location", "quantity", "updated_at")
    return latest_by_key(valid, STOCK_KEY, ["updated_at", "quantity"])


def locations_with_stock(products: DataFrame, stock: DataFrame) -> DataFrame:
    """Per catalog product, the sorted distinct locations where its quantity is positive.

    A product has at most one row per location, so each list is bounded by the
    number of locations.
    """
    stocked = (
        stock.filter(F.col("quantity") > 0)
        .groupBy("product_id")
        .agg(F.array_sort(F.collect_set("location")).alias("location_with_stock"))
    )
    return (
        products.select("product_id")
        .join(stocked, "product_id", "left")
        .select("product_id", F.coalesce("location_with_stock", F.array().cast("array<string>")).alias("location_with_stock"))
    )


def generate_stock(products: DataFrame, seed: int, locations: int = 100) -> DataFrame:
    """A quantity 0-100 for every product and every location ``local0..local<locations-1>``.

    Quantities are a hash of (seed, product_id, location), so the same input
    and seed give the same rows whatever the partitioning.
    """
    loc = F.explode(F.sequence(F.lit(0), F.lit(locations - 1))).alias("_i")
    if locations < 1:
        return products.select("product_id", F.lit("").alias("location"), F.lit(0).alias("quantity")).limit(0)
    expanded = products.select("product_id", loc)
    location = F.concat(F.lit("local"), F.col("_i").cast("string"))
    quantity = F.pmod(F.xxhash64(F.lit(seed), F.col("product_id"), location), F.lit(101)).cast("int")
    return expanded.select("product_id", location.alias("location"), quantity.alias("quantity"))
