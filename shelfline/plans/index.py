"""Search index and autocomplete jobs: build and refresh postings, build the
suggestion dictionary, and answer autocomplete requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import table_root
from ..functions.text import tokens
from ..operators import index as IX
from ..operators import suggest as SG
from ..sources.sinks import publish_table
from ..sources.tables import read_table
from . import catalog


def publish_search_tables(spark: SparkSession, products: DataFrame) -> None:
    """Rebuild and store what searches and autocomplete read: postings and dictionary."""
    publish_table(IX.build_postings(products), table_root(spark, "postings"), sort_by=IX.POSTINGS_ORDER)
    publish_table(SG.build_dictionary(products), table_root(spark, "suggest_dictionary"), sort_by=["product_id"])


def search_index_build(spark: SparkSession, root: str) -> DataFrame:
    """Full reindex of name and short_description; postings stored sorted by field, token."""
    postings = IX.build_postings(read_table(spark, root, "product"))
    version = publish_table(postings, table_root(spark, "postings"), sort_by=IX.POSTINGS_ORDER)
    return spark.read.parquet(version)


def search_index_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Postings after the update files: changed and added products get the postings of their final rows."""
    products = read_table(spark, root, "product")
    postings = IX.build_postings(products)
    updates = catalog.parsed_rows(spark, catalog.load_product_lines(spark, root))
    final = catalog.upserted_catalog(products, updates)
    changed = final.join(updates.select("product_id").distinct(), "product_id", "left_semi")
    refreshed = IX.refresh_postings(postings, changed)
    version = publish_table(refreshed, table_root(spark, "postings"), sort_by=IX.POSTINGS_ORDER)
    return spark.read.parquet(version)


def typed_searches(messages: DataFrame) -> DataFrame:
    """The distinct texts ``q`` that shoppers typed: messages that are JSON objects with a text member ``q``."""
    typed = F.try_variant_get(F.try_parse_json("msg_value"), "$.q", "variant")
    is_text = F.schema_of_variant(typed) == "STRING"
    return messages.filter(is_text).select(F.get_json_object("msg_value", "$.q").alias("q")).distinct()


def typed_search_results(spark: SparkSession, root: str, limit: int = 10) -> DataFrame:
    """The first page of hits for every text that shoppers typed, answered from the stored postings.

    A hit has any token of the text in its name; the best rated come first.
    """
    postings = search_index_build(spark, root).filter(F.col("field") == "name")
    searches = typed_searches(read_table(spark, root, "event_messages"))
    words = searches.select("q", F.explode(F.array_distinct(tokens("q"))).alias("token"))
    products = read_table(spark, root, "product").select("product_id", "name", "avg_rating")
    hits = words.join(best_of_tokens(postings, products, limit), "token").select("q", "product_id").distinct()
    return _first_page(hits.join(products, "product_id"), "q", limit).select(
        "q", "position", "product_id", "name", "avg_rating"
    )


def _first_page(rated: DataFrame, key: str, limit: int) -> DataFrame:
    """The ``limit`` best rated rows of each ``key``, numbered from 1 in ``position``."""
    best = Window.partitionBy(key).orderBy(F.col("avg_rating").desc_nulls_last(), "product_id")
    return rated.withColumn("position", F.row_number().over(best)).filter(F.col("position") <= limit)


def best_of_tokens(postings: DataFrame, products: DataFrame, limit: int) -> DataFrame:
    """``(token, product_id)`` of each token's ``limit`` best rated products.

    A product on the first page of a text is also among the best of each token
    that it shares with the text. So pages can be put together from these rows,
    and no text is joined with all products of a frequent token.
    """
    rated = postings.select("token", "product_id").join(products.select("product_id", "avg_rating"), "product_id")
    return _first_page(rated, "token", limit).select("token", "product_id")


def dictionary(spark: SparkSession, root: str) -> DataFrame:
    return SG.build_dictionary(read_table(spark, root, "product"))


def suggest_dictionary_build(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the name autocomplete dictionary (rebuilt only when this job runs)."""
    version = publish_table(dictionary(spark, root), table_root(spark, "suggest_dictionary"), sort_by=["product_id"])
    return spark.read.parquet(version)


def suggest_names(spark: SparkSession, root: str) -> DataFrame:
    """Autocomplete for ``Lig``: the ten heaviest names with a word starting with ``lig``."""
    return SG.suggest(dictionary(spark, root), "Lig", 10)


def suggest_names_in_department(spark: SparkSession, root: str) -> DataFrame:
    """Autocomplete for ``dema`` within the department context ``ending``."""
    return SG.suggest(dictionary(spark, root), "dema", 10, contexts=["ending"])


def suggest_multiword(spark: SparkSession, root: str) -> DataFrame:
    """Autocomplete for ``light de``: the word ``light`` plus a word starting with ``de``."""
    return SG.suggest(dictionary(spark, root), "light de", 10)


def autocomplete_table(spark: SparkSession, root: str) -> DataFrame:
    """Store the ten heaviest names for every word beginning that a shopper can type, overall and per department."""
    table = SG.completions(suggest_dictionary_build(spark, root))
    version = publish_table(table, table_root(spark, "autocomplete"), sort_by=["context", "prefix", "position"])
    return spark.read.parquet(version)


# Expected results as DuckDB SQL, over views named like the tables.
def _tokens_sql(col: str) -> str:
    from .search import _tokens_sql as t

    return t(col)


POSTINGS_SQL = f"""
SELECT DISTINCT field, token, product_id FROM (
  SELECT 'name' AS field, unnest({_tokens_sql('name')}) AS token, product_id FROM product
  UNION ALL
  SELECT 'short_description', unnest({_tokens_sql('short_description')}), product_id FROM product) t
"""
DICTIONARY_SQL = """
SELECT product_id, name AS term, coalesce(rating_count, 0)::BIGINT AS weight, short_description AS payload,
       department AS context
FROM product WHERE name IS NOT NULL
"""


def _suggest_sql(last: str, whole: list[str], context: str | None = None) -> str:
    conds = [f"len(list_filter({_tokens_sql('term')}, lambda t: starts_with(t, '{last}'))) > 0"]
    conds += [f"list_contains({_tokens_sql('term')}, '{w}')" for w in whole]
    if context is not None:
        conds.append(f"context = '{context}'")
    return f"""
SELECT position, product_id, term, weight, payload FROM (
  SELECT row_number() OVER (ORDER BY weight DESC, product_id)::INTEGER AS position, *
  FROM ({DICTIONARY_SQL}) d WHERE {' AND '.join(conds)}) t
WHERE position <= 10
"""


SUGGEST_NAMES_SQL = _suggest_sql("lig", [])
SUGGEST_IN_DEPARTMENT_SQL = _suggest_sql("dema", [], "ending")
SUGGEST_MULTIWORD_SQL = _suggest_sql("de", ["light"])
AUTOCOMPLETE_SQL = f"""
WITH words AS (SELECT DISTINCT d.*, unnest({_tokens_sql('term')}) AS word FROM ({DICTIONARY_SQL}) d),
typed AS (SELECT DISTINCT product_id, term, weight, payload, context, word[:n] AS prefix
          FROM words, LATERAL unnest(range(1, length(word) + 1)) r(n)),
scoped AS (SELECT * FROM typed WHERE context IS NOT NULL
           UNION ALL SELECT product_id, term, weight, payload, NULL, prefix FROM typed)
SELECT * FROM (
  SELECT context, prefix, row_number() OVER (PARTITION BY context, prefix ORDER BY weight DESC, product_id)::INTEGER AS position,
         product_id, term, weight, payload FROM scoped) t
WHERE position <= 10
"""
