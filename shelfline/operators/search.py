"""Catalog search: term, exact, membership and range filters; sorted pages;
field and range facets.

Filters are plain predicates, so Catalyst pushes exact and range tests into
the Parquet scan and prunes columns. Chained filters are ANDed; values within
one filter are ORed. Pages are top-k cuts (``TakeOrderedAndProject``), never a
full sort, and facets are one scan, one aggregation and a per-field top-k.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import has_any_token
from .ordering import number_rows


def filter_term(products: DataFrame, field: str, text: str) -> DataFrame:
    """Rows whose tokenized ``field`` contains any token of ``text``."""
    return products.filter(has_any_token(field, text))


def filter_exact(products: DataFrame, field: str, values: Iterable[str]) -> DataFrame:
    """Rows whose untokenized ``field`` equals one of ``values`` exactly."""
    return products.filter(F.col(field).isin(list(values)))


def filter_contains(products: DataFrame, field: str, values: Iterable[str]) -> DataFrame:
    """Rows whose multi-valued ``field`` holds one of ``values`` exactly."""
    vals = list(values)
    cond = F.arrays_overlap(F.col(field), F.array(*[F.lit(v) for v in vals]))
    return products.filter(F.coalesce(cond, F.lit(False)))


def filter_range(products: DataFrame, field: str, low=None, high=None) -> DataFrame:
    """Rows with ``low <= field <= high``; either bound may be omitted. Nulls never pass."""
    cond = F.col(field).isNotNull()
    if low is not None:
        cond = cond & (F.col(field) >= F.lit(low))
    if high is not None:
        cond = cond & (F.col(field) <= F.lit(high))
    return products.filter(cond)


def sort_keys(sort: Sequence[tuple[str, bool]], tiebreak: str = "product_id") -> list[Column]:
    """Sort columns for ``[(column, descending), ...]``: nulls last, then ``tiebreak`` ascending."""
    cols = [F.col(c).desc_nulls_last() if desc else F.col(c).asc_nulls_last() for c, desc in sort]
    return cols + [F.col(tiebreak).asc()]


def search_page(
    hits: DataFrame,
    sort: Sequence[tuple[str, bool]],
    start: int = 0,
    limit: int = 10,
    tiebreak: str = "product_id",
) -> DataFrame:
    """Hits ``start+1 .. start+limit`` in sort order, with a 1-based ``position``.

    Planned as a top-``start+limit`` cut per partition and one merge, so the
    work is bounded by the page, not by the number of hits. ``next_page``
    continues from there at the same cost for any page.
    """
    keys = sort_keys(sort, tiebreak)
    top = hits.orderBy(*keys).limit(start + limit)
    pos = F.row_number().over(Window.orderBy(*keys)).cast("int")
    paged = top.withColumn("position", pos).filter(F.col("position") > start)
    return paged.select("position", *hits.columns)


def follows(last: Mapping[str, object], sort: Sequence[tuple[str, bool]], tiebreak: str = "product_id") -> Column:
    """True for rows that come after the row ``last`` in sort order."""
    after = F.lit(False)
    for name, desc in reversed([*sort, (tiebreak, False)]):
        col, value = F.col(name), last[name]
        if value is None:  # nulls come last, so only the other keys can tell
            after = col.isNull() & after
        else:
            after = col.isNull() | (col < F.lit(value) if desc else col > F.lit(value)) | ((col == F.lit(value)) & after)
    return F.coalesce(after, F.lit(False))


def next_page(
    hits: DataFrame, sort: Sequence[tuple[str, bool]], last: Mapping[str, object], limit: int = 10, tiebreak: str = "product_id"
) -> DataFrame:
    """The ``limit`` hits after ``last``, the last row of the page before, which has its ``position``.

    However deep the page lies, no task sorts or keeps more than ``limit`` rows.
    """
    page = search_page(hits.filter(follows(last, sort, tiebreak)), sort, 0, limit, tiebreak)
    return page.withColumn("position", F.col("position") + F.lit(last["position"]))


def listing_pages(products: DataFrame, listings: Column, sort: Sequence[tuple[str, bool]], size: int = 10, tiebreak: str = "product_id") -> DataFrame:
    """Every page of several listings: ``listing``, ``page``, ``position`` and the columns of ``products``.

    ``listings`` is an array of the names of the listings a product is in, one of
    which may be null. Rows are numbered along one sort of all listings, so that
    the largest one is spread over many tasks.
    """
    columns = products.columns
    listed = products.select(F.explode(listings).alias("listing"), *columns)
    numbered = number_rows(listed, [F.col("listing").asc_nulls_first(), *sort_keys(sort, tiebreak)], "_place")
    first = numbered.groupBy(F.col("listing").alias("_listing")).agg(F.min("_place").alias("_first"))
    position = (F.col("_place") - F.col("_first") + 1).cast("int")
    return numbered.join(first, F.col("listing").eqNullSafe(F.col("_listing"))).withColumn("position", position).select(
        "listing", F.ceil(F.col("position") / size).cast("int").alias("page"), "position", *columns
    )


def _field_values(field: str, dtype_is_array: bool) -> Column:
    """Array of (field, value) structs a product contributes to a field facet."""
    empty = F.array().cast("array<struct<field:string,value:string>>")
    if dtype_is_array:
        vals = F.filter(F.array_distinct(F.col(field)), lambda v: v.isNotNull())
        pairs = F.transform(vals, lambda v: F.struct(F.lit(field).alias("field"), v.cast("string").alias("value")))
        return F.coalesce(pairs, empty)
    one = F.struct(F.lit(field).alias("field"), F.col(field).cast("string").alias("value"))
    return F.when(F.col(field).isNotNull(), F.array(one)).otherwise(empty)


def facet_fields(hits: DataFrame, fields: Sequence[str], limit: int = 10) -> DataFrame:
    """Top ``limit`` values per field by number of hits: ``(field, value, hits)``.

    A product counts once per distinct value; nulls and empty arrays add
    nothing. Ties go to the smaller value. One scan explodes every field's
    values, one aggregation counts them (partial counts before the shuffle),
    and a per-field rank filter keeps the top values.
    """
    types = dict(hits.dtypes)
    parts = [_field_values(f, types[f].startswith("array")) for f in fields]
    pairs = hits.select(F.explode(F.concat(*parts)).alias("fv")).select("fv.field", "fv.value")
    counts = pairs.groupBy("field", "value").agg(F.count(F.lit(1)).alias("hits"))
    w = Window.partitionBy("field").orderBy(F.col("hits").desc(), F.col("value").asc())
    return (
        counts.withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") <= limit)
        .select("field", "value", "hits")
    )


def _range_bucket(field: str, start: float, end: float, gap: float, include_end: bool = False, scale: int = 2) -> Column:
    """Number of the bucket that holds ``field``; null outside the range."""
    dec = f"decimal(20,{max(scale, 6)})"
    x = F.col(field).cast(dec)
    lo, hi, g = F.lit(str(start)).cast(dec), F.lit(str(end)).cast(dec), F.lit(str(gap)).cast(dec)
    idx = F.floor((x - lo) / g).cast("long")
    in_range = (x >= lo) & ((x < hi) | (F.lit(include_end) & (x == hi)))
    return F.when(in_range, F.when(x == hi, F.lit(int(round((end - start) / gap)) - 1)).otherwise(idx))


def facet_range(
    hits: DataFrame,
    field: str,
    start: float,
    end: float,
    gap: float,
    include_end: bool = False,
    scale: int = 2,
) -> DataFrame:
    """Histogram of ``field`` over ``[start, end)`` in steps of ``gap``: ``(bucket_start, hits)``.

    Every bucket is returned, empty ones with 0. Bucket numbers are computed in
    decimal so 2-place values fall on the right side of each edge.
    ``include_end`` also counts values equal to ``end`` in the last bucket.
    """
    n = int(round((end - start) / gap))
    counted = (
        hits.select(_range_bucket(field, start, end, gap, include_end, scale).alias("bucket"))
        .filter(F.col("bucket").isNotNull())
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("hits"))
    )
    spark = hits.sparkSession
    buckets = spark.range(n).withColumnRenamed("id", "bucket")
    return (
        buckets.join(F.broadcast(counted), "bucket", "left")
        .select(
            (F.lit(start) + F.col("bucket") * F.lit(gap)).cast("double").alias("bucket_start"),
            F.coalesce(F.col("hits"), F.lit(0)).cast("long").alias("hits"),
        )
    )


def facet_combined(
    hits: DataFrame,
    fields: Sequence[str],
    range_field: str,
    start: float,
    end: float,
    gap: float,
    limit: int = 10,
) -> DataFrame:
    """Field facets (cut to ``limit``) plus an uncut range facet, as ``(field, value, hits)``.

    One scan gives the values of all fields and the range's bucket; the empty
    buckets are added to the count as rows of no hits.
    """
    types, n = dict(hits.dtypes), int(round((end - start) / gap))
    bucket = _range_bucket(range_field, start, end, gap)
    ranged = F.when(bucket.isNotNull(), F.array(F.struct(F.lit(None).cast("string").alias("field"), bucket.cast("string").alias("value"))))
    values = F.concat(*(_field_values(f, types[f].startswith("array")) for f in fields), F.coalesce(ranged, F.array().cast("array<struct<field:string,value:string>>")))
    found = hits.select(F.explode(values).alias("v")).select("v.field", "v.value", F.lit(1).alias("n"))
    buckets = hits.sparkSession.range(n).select(F.lit(None).cast("string").alias("field"), F.col("id").cast("string").alias("value"), F.lit(0).alias("n"))
    counts = found.unionByName(buckets).groupBy("field", "value").agg(F.sum("n").alias("hits"))
    best = Window.partitionBy("field").orderBy(F.col("hits").desc(), F.col("value").asc())
    kept = counts.withColumn("rank", F.row_number().over(best)).filter(
        (F.col("rank") <= max(limit, n)) & (F.col("field").isNull() | (F.col("rank") <= limit))
    )
    low = (F.lit(start) + F.when(F.col("field").isNull(), F.col("value")).try_cast("long") * F.lit(gap)).cast("double").cast("string")
    return kept.select(F.coalesce("field", F.lit(range_field)).alias("field"), F.when(F.col("field").isNull(), low).otherwise(F.col("value")).alias("value"), "hits")


@dataclass
class SearchRequest:
    """One storefront search: chained filters (ANDed), a sort, a page and facets.

    ``terms`` maps a tokenized field to query text, ``exact`` an untokenized
    field to accepted values, ``contains`` a multi-valued field to values,
    ``ranges`` a numeric field to inclusive ``(low, high)`` bounds (either may
    be None). ``sort`` lists ``(column, descending)``; ties go to product_id.
    """

    terms: dict[str, str] = field(default_factory=dict)
    exact: dict[str, list[str]] = field(default_factory=dict)
    contains: dict[str, list[str]] = field(default_factory=dict)
    ranges: dict[str, tuple] = field(default_factory=dict)
    sort: list[tuple[str, bool]] = field(default_factory=list)
    start: int = 0
    limit: int = 10
    facet_fields: list[str] = field(default_factory=list)
    facet_limit: int = 10
    range_facet: tuple[str, float, float, float] | None = None


def apply_filters(products: DataFrame, request: SearchRequest) -> DataFrame:
    """The hits of a request: every filter applied, cheapest (pushed to the scan) first."""
    hits = products
    for name, values in request.exact.items():
        hits = filter_exact(hits, name, values)
    for name, (low, high) in request.ranges.items():
        hits = filter_range(hits, name, low, high)
    for name, values in request.contains.items():
        hits = filter_contains(hits, name, values)
    for name, text in request.terms.items():
        hits = filter_term(hits, name, text)
    return hits


def run_search(products: DataFrame, request: SearchRequest) -> tuple[DataFrame, DataFrame | None]:
    """(page, facets) of a request; facets are None when none are asked for."""
    hits = apply_filters(products, request)
    page = search_page(hits, request.sort, request.start, request.limit)
    facets = None
    if request.facet_fields and request.range_facet:
        rf, lo, hi, gap = request.range_facet
        facets = facet_combined(hits, request.facet_fields, rf, lo, hi, gap, request.facet_limit)
    elif request.facet_fields:
        facets = facet_fields(hits, request.facet_fields, request.facet_limit)
    elif request.range_facet:
        rf, lo, hi, gap = request.range_facet
        facets = facet_range(hits, rf, lo, hi, gap).select(
            F.lit(rf).alias("field"), F.col("bucket_start").cast("string").alias("value"), "hits"
        )
    return page, facets
