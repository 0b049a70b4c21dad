"""Name autocomplete: a weighted dictionary and infix lookups.

Each product with a name is one entry: the name as term, rating count as
weight, short description as payload, department as context. A typed text
matches an entry when every typed token but the last equals a token of the
term and the last typed token starts a token of the term. Matches are ranked
by weight, then product id, with a top-k cut per partition.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import query_tokens, tokens


def build_dictionary(products: DataFrame) -> DataFrame:
    """``(product_id, term, weight, payload, context)`` for every product with a name."""
    return products.filter(F.col("name").isNotNull()).select(
        "product_id",
        F.col("name").alias("term"),
        F.coalesce(F.col("rating_count").cast("long"), F.lit(0).cast("long")).alias("weight"),
        F.col("short_description").alias("payload"),
        F.col("department").alias("context"),
    )


def suggest(dictionary: DataFrame, text: str, count: int = 10,
            contexts: Iterable[str] | None = None) -> DataFrame:
    """Top ``count`` entries matching ``text``: ``(position, product_id, term, weight, payload)``."""
    entries = dictionary
    if contexts is not None:
        entries = entries.filter(F.col("context").isin(list(contexts)))
    qt = query_tokens(text)
    n = F.size(qt)
    last = F.try_element_at(qt, F.lit(-1))
    # A cheap substring test on the last typed token runs before tokenizing the term.
    cheap = F.lower(F.col("term")).contains(last)
    term_tokens = tokens(F.col("term"))
    whole = F.forall(F.slice(qt, 1, F.greatest(n - 1, F.lit(0))), lambda q: F.array_contains(term_tokens, q))
    prefix = F.exists(term_tokens, lambda t: t.startswith(last))
    matches = entries.filter((n > 0) & cheap & whole & prefix)
    order = [F.col("weight").desc(), F.col("product_id").asc()]
    top = matches.orderBy(*order).limit(count)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "product_id", "term", "weight", "payload",
    )


def completions(dictionary: DataFrame, count: int = 10) -> DataFrame:
    """The ``count`` heaviest entries for every beginning of a word, overall and within each context.

    One row per ``context`` (null: all entries), ``prefix`` and ``position``, with
    the entry's columns as ``suggest`` gives them for that prefix. Only ids and
    weights are multiplied by prefixes, and every task keeps no more than
    ``count`` of them for a prefix before they are shuffled; terms and payloads join the rows that are left.
    """
    words = F.array_distinct(tokens("term"))
    beginnings = F.transform(words, lambda w: F.transform(F.sequence(F.lit(1), F.length(w)), lambda n: F.substring(w, F.lit(1), n)))
    typed = dictionary.select("product_id", "weight", "context", F.explode(F.array_distinct(F.flatten(beginnings))).alias("prefix"))
    contexts = F.when(F.col("context").isNull(), F.array(F.col("context"))).otherwise(F.array(F.lit(None).cast("string"), F.col("context")))
    each = typed.select(F.explode(contexts).alias("context"), "prefix", "product_id", "weight")
    best = Window.partitionBy("context", "prefix").orderBy(F.col("weight").desc(), "product_id")
    kept = each.withColumn("position", F.row_number().over(best)).filter(F.col("position") <= count)
    entries = dictionary.select("product_id", "term", "weight", "payload")
    return kept.drop("weight").join(entries, "product_id").select(
        "context", "prefix", "position", "product_id", "term", "weight", "payload"
    )


def complete(table: DataFrame, text: str, context: str | None = None) -> DataFrame:
    """What the stored ``completions`` offer for one typed word, best first."""
    typed = F.try_element_at(query_tokens(text), F.lit(1))
    rows = table.filter(F.col("context").eqNullSafe(F.lit(context)) & (F.col("prefix") == typed))
    return rows.orderBy("position").select("position", "product_id", "term", "weight", "payload")
