"""Search postings: (field, token, product_id) for the tokenized text fields.

Postings turn a token search into an equality lookup on a column stored
sorted by (field, token), so Parquet statistics skip most files. Building
them is one map-side explode; refreshing replaces the postings of changed
products with an anti join and a union, never a rebuild.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import query_tokens, tokens

TEXT_FIELDS = ("name", "short_description")
POSTINGS_ORDER = ["field", "token", "product_id"]


def _field_postings(field: str):
    """Distinct tokens of one field as (field, token) structs."""
    distinct = F.array_distinct(F.coalesce(tokens(field), F.array().cast("array<string>")))
    return F.transform(distinct, lambda t: F.struct(F.lit(field).alias("field"), t.alias("token")))


def build_postings(products: DataFrame, fields: Sequence[str] = TEXT_FIELDS) -> DataFrame:
    """One row per distinct (field, token, product_id); null or empty text gives none."""
    per_field = F.array(*[_field_postings(f) for f in fields])
    return products.select("product_id", F.explode(F.flatten(per_field)).alias("p")).select(
        F.col("p.field").alias("field"), F.col("p.token").alias("token"), "product_id"
    )


def refresh_postings(postings: DataFrame, changed_products: DataFrame,
                     fields: Sequence[str] = TEXT_FIELDS) -> DataFrame:
    """Postings after ``changed_products`` (final rows of changed or added products) replace their old entries."""
    changed_ids = changed_products.select("product_id")
    kept = postings.join(changed_ids, "product_id", "left_anti")
    return kept.unionByName(build_postings(changed_products, fields)).select(*POSTINGS_ORDER)


def products_with_token(postings: DataFrame, field: str, text: str) -> DataFrame:
    """Product ids with a posting for any token of ``text`` in ``field``."""
    qt = query_tokens(text)
    return postings.filter((F.col("field") == field) & F.array_contains(qt, F.col("token"))).select("product_id").distinct()
