"""The shop's catalog searches.

Each job answers one storefront request over the ``product`` table: a term
search with a sorted page, facets over the hits, exact and range filters, and
lookups that join search hits to stock and shopper activity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..config import table_root
from ..functions.text import TOKEN_PATTERN
from ..operators import search as S
from ..sources.sinks import publish_table
from ..sources.tables import read_table

FACET_FIELDS = ("product_tags", "brandname", "department")


def light_hits(spark: SparkSession, root: str) -> DataFrame:
    """Products whose name has the word ``light``."""
    return S.filter_term(read_table(spark, root, "product"), "name", "light")


def search_term_page(spark: SparkSession, root: str) -> DataFrame:
    """Name search for ``light``, best rated first, second page of ten, all product columns."""
    return S.search_page(light_hits(spark, root), [("avg_rating", True)], start=10, limit=10)


def search_rating_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Average-rating histogram of the ``light`` hits: buckets 0-1, ..., 4-5 (5.00 excluded)."""
    return S.facet_range(light_hits(spark, root), "avg_rating", 0, 5, 1)


def search_blue_histogram(spark: SparkSession, root: str) -> DataFrame:
    """The same histogram of the products whose name has the word ``blue``."""
    return S.facet_range(S.filter_term(read_table(spark, root, "product"), "name", "blue"), "avg_rating", 0, 5, 1)


def search_field_facets(spark: SparkSession, root: str) -> DataFrame:
    """Top 10 tags, brands and departments of the ``light`` hits."""
    return S.facet_fields(light_hits(spark, root), FACET_FIELDS, limit=10)


def search_combined_facets(spark: SparkSession, root: str) -> DataFrame:
    """Field facets and the rating histogram of the ``light`` hits in one result."""
    return S.facet_combined(light_hits(spark, root), FACET_FIELDS, "avg_rating", 0, 5, 1, limit=10)


def search_sort_by_name(spark: SparkSession, root: str) -> DataFrame:
    """The ``light`` hits ordered by the stored (untokenized) name, first page of ten."""
    page = S.search_page(light_hits(spark, root).select("product_id", "name"), [("name", False)], 0, 10)
    return page.select("position", "product_id", "name")


def search_description_term(spark: SparkSession, root: str) -> DataFrame:
    """Every product whose short description has the word ``light``."""
    products = read_table(spark, root, "product").select("product_id", "name", "short_description")
    return S.filter_term(products, "short_description", "light")


def search_exact_filter(spark: SparkSession, root: str) -> DataFrame:
    """Products whose department is exactly ``lighting``."""
    products = read_table(spark, root, "product").select("product_id", "name", "department", "price")
    return S.filter_exact(products, "department", ["lighting"])


def search_tag_location_filter(spark: SparkSession, root: str) -> DataFrame:
    """Products tagged ``sale`` and listed as stocked at ``local7``."""
    products = read_table(spark, root, "product").select(
        "product_id", "name", "product_tags", "location_with_stock"
    )
    hits = S.filter_contains(products, "product_tags", ["sale"])
    hits = S.filter_contains(hits, "location_with_stock", ["local7"])
    return hits.select("product_id", "name")


def search_price_range(spark: SparkSession, root: str) -> DataFrame:
    """Products priced 10.00-50.00 with an average rating of 4.0-5.0, bounds inclusive."""
    products = read_table(spark, root, "product").select("product_id", "price", "avg_rating")
    hits = S.filter_range(products, "price", F.lit("10.00").cast("decimal(12,2)"), F.lit("50.00").cast("decimal(12,2)"))
    return S.filter_range(hits, "avg_rating", 4.0, 5.0)


def search_multi_filter_page(spark: SparkSession, root: str) -> DataFrame:
    """Description word ``light``, department ``lighting``, price <= 250: cheapest 20."""
    products = read_table(spark, root, "product").select(
        "product_id", "name", "short_description", "department", "price"
    )
    hits = S.filter_exact(products, "department", ["lighting"])
    hits = S.filter_range(hits, "price", high=F.lit("250.00").cast("decimal(12,2)"))
    hits = S.filter_term(hits, "short_description", "light")
    page = S.search_page(hits, [("price", False)], start=0, limit=20)
    return page.select("position", "product_id", "name", "price")


def viewed_products(spark: SparkSession, root: str) -> DataFrame:
    """Catalog rows of every product in any shopper's recently viewed list."""
    products = read_table(spark, root, "product")
    viewed = (
        read_table(spark, root, "shoppers")
        .select(F.explode("last_10_products_views").alias("product_id"))
        .distinct()
    )
    return products.join(viewed, "product_id", "left_semi").select(*schemas.PRODUCT_COLUMNS)


def catalog_listing_pages(spark: SparkSession, root: str) -> DataFrame:
    """Store the browse pages of the whole catalog (null listing) and of each department, best rated first, ten products a page."""
    products = read_table(spark, root, "product").select("product_id", "name", "avg_rating", "price", "department")
    everything = F.lit(None).cast("string")
    listings = F.when(F.col("department").isNull(), F.array(everything)).otherwise(F.array(everything, F.col("department")))
    pages = S.listing_pages(products, listings, [("avg_rating", True)]).drop("department")
    version = publish_table(pages, table_root(spark, "listing_pages"), sort_by=["listing", "page", "position"])
    return spark.read.parquet(version)


def listing_page(pages: DataFrame, listing: str | None, page: int) -> DataFrame:
    """One stored page; its files are found by listing and page, whatever comes before."""
    return pages.filter(F.col("listing").eqNullSafe(F.lit(listing)) & (F.col("page") == page)).orderBy("position")


# Expected results of the searches above as DuckDB SQL, over views named like the tables.
_SQL_PATTERN = TOKEN_PATTERN.replace("'", "''")


def _tokens_sql(col: str) -> str:
    return f"regexp_extract_all(lower({col}), '{_SQL_PATTERN}', 0)"


LIGHT_HITS_SQL = f"SELECT * FROM product WHERE list_contains({_tokens_sql('name')}, 'light')"

SEARCH_TERM_PAGE_SQL = f"""
SELECT position, product_id, name, brandname, short_description, department, long_description_path,
       image_paths, video_paths, sku, upc, product_tags, rating_count, avg_rating, price, location_with_stock
FROM (SELECT row_number() OVER (ORDER BY avg_rating DESC NULLS LAST, product_id) AS position, *
      FROM ({LIGHT_HITS_SQL}) h) t
WHERE position BETWEEN 11 AND 20
"""

RATING_HISTOGRAM_SQL = f"""
SELECT b::DOUBLE AS bucket_start,
       (SELECT count(*) FROM ({LIGHT_HITS_SQL}) h
         WHERE h.avg_rating::DECIMAL(12,2) >= b AND h.avg_rating::DECIMAL(12,2) < b + 1) AS hits
FROM range(0, 5) r(b)
"""

BLUE_HISTOGRAM_SQL = RATING_HISTOGRAM_SQL.replace("'light'", "'blue'")

_FIELD_FACETS = f"""
SELECT field, value, hits FROM (
  SELECT field, value, count(*) AS hits,
         row_number() OVER (PARTITION BY field ORDER BY count(*) DESC, value) AS rk
  FROM (
    SELECT DISTINCT 'product_tags' AS field, unnest(product_tags) AS value, product_id FROM ({LIGHT_HITS_SQL}) h
    UNION ALL SELECT 'brandname', brandname, product_id FROM ({LIGHT_HITS_SQL}) h WHERE brandname IS NOT NULL
    UNION ALL SELECT 'department', department, product_id FROM ({LIGHT_HITS_SQL}) h WHERE department IS NOT NULL
  ) v WHERE value IS NOT NULL
  GROUP BY field, value
) t WHERE rk <= 10
"""
FIELD_FACETS_SQL = _FIELD_FACETS

COMBINED_FACETS_SQL = f"""
{_FIELD_FACETS}
UNION ALL
SELECT 'avg_rating' AS field, printf('%.1f', bucket_start) AS value, hits FROM ({RATING_HISTOGRAM_SQL}) r
"""

SORT_BY_NAME_SQL = f"""
SELECT position, product_id, name FROM (
  SELECT row_number() OVER (ORDER BY name, product_id) AS position, product_id, name FROM ({LIGHT_HITS_SQL}) h
) t WHERE position <= 10
"""

DESCRIPTION_TERM_SQL = f"""
SELECT product_id, name, short_description FROM product
WHERE list_contains({_tokens_sql('short_description')}, 'light')
"""

EXACT_FILTER_SQL = "SELECT product_id, name, department, price FROM product WHERE department = 'lighting'"

TAG_LOCATION_SQL = """
SELECT product_id, name FROM product
WHERE list_contains(product_tags, 'sale') AND list_contains(location_with_stock, 'local7')
"""

PRICE_RANGE_SQL = """
SELECT product_id, price, avg_rating FROM product
WHERE price BETWEEN 10.00 AND 50.00 AND avg_rating BETWEEN 4.0 AND 5.0
"""

MULTI_FILTER_PAGE_SQL = f"""
SELECT position, product_id, name, price FROM (
  SELECT row_number() OVER (ORDER BY price, product_id) AS position, product_id, name, price FROM product
  WHERE list_contains({_tokens_sql('short_description')}, 'light')
    AND department = 'lighting' AND price <= 250.00
) t WHERE position <= 20
"""

VIEWED_PRODUCTS_SQL = """
SELECT * FROM product
WHERE product_id IN (SELECT unnest(last_10_products_views) FROM shoppers WHERE last_10_products_views IS NOT NULL)
"""

LISTING_PAGES_SQL = """
SELECT listing, ((position - 1) // 10 + 1)::INTEGER AS page, position::INTEGER AS position, product_id, name, avg_rating, price FROM (
  SELECT *, row_number() OVER (PARTITION BY listing ORDER BY avg_rating DESC NULLS LAST, product_id) AS position FROM (
    SELECT NULL AS listing, * FROM product UNION ALL SELECT department, * FROM product WHERE department IS NOT NULL) l) p
"""
