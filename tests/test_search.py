import pytest
from pyspark.sql import functions as F

from shelfline.operators import search as S
from shelfline.plans import index, search, stock
from tests.conftest import rows_of, sql_rows

ORACLES = {
    search.search_term_page: search.SEARCH_TERM_PAGE_SQL,
    search.search_rating_histogram: search.RATING_HISTOGRAM_SQL,
    search.search_field_facets: search.FIELD_FACETS_SQL,
    search.search_combined_facets: search.COMBINED_FACETS_SQL,
    search.search_sort_by_name: search.SORT_BY_NAME_SQL,
    search.search_description_term: search.DESCRIPTION_TERM_SQL,
    search.search_exact_filter: search.EXACT_FILTER_SQL,
    search.search_tag_location_filter: search.TAG_LOCATION_SQL,
    search.search_price_range: search.PRICE_RANGE_SQL,
    search.search_multi_filter_page: search.MULTI_FILTER_PAGE_SQL,
    search.viewed_products: search.VIEWED_PRODUCTS_SQL,
    stock.search_hits_in_stock: stock.HITS_IN_STOCK_SQL,
    index.search_index_build: index.POSTINGS_SQL,
    index.suggest_dictionary_build: index.DICTIONARY_SQL,
    index.suggest_names: index.SUGGEST_NAMES_SQL,
    index.suggest_names_in_department: index.SUGGEST_IN_DEPARTMENT_SQL,
    index.suggest_multiword: index.SUGGEST_MULTIWORD_SQL,
    search.catalog_listing_pages: search.LISTING_PAGES_SQL,
    index.autocomplete_table: index.AUTOCOMPLETE_SQL,
}


@pytest.mark.parametrize("job", list(ORACLES), ids=lambda j: j.__name__)
def test_search_match_expected_sql(spark, sf01, job):
    assert rows_of(job(spark, sf01)) == sql_rows(sf01, ORACLES[job])


def test_rating_histogram_edges(spark):
    df = spark.createDataFrame([(x,) for x in (0.0, 0.99, 1.0, 4.99, 5.0, None)], "avg_rating double")
    got = [r["hits"] for r in S.facet_range(df, "avg_rating", 0, 5, 1).orderBy("bucket_start").collect()]
    assert got == [2, 1, 0, 0, 1]
    got = [r["hits"] for r in S.facet_range(df, "avg_rating", 0, 5, 1, include_end=True).orderBy("bucket_start").collect()]
    assert got == [2, 1, 0, 0, 2]


def test_decimal_bucket_edges(spark):
    df = spark.createDataFrame([(0.3,), (0.29,), (0.1,)], "x double")
    got = {r["bucket_start"]: r["hits"] for r in S.facet_range(df, "x", 0, 0.5, 0.1).collect()}
    assert [v for _, v in sorted(got.items())] == [0, 1, 1, 1, 0]


def test_field_facets_count_each_tag_once_and_break_ties_by_value(spark):
    rows = [("p1", ["a", "b", "a"], "X"), ("p2", ["b"], "Y"), ("p3", [], None), ("p4", None, "X")]
    df = spark.createDataFrame(rows, "product_id string, tags array<string>, brand string")
    got = sorted(map(tuple, S.facet_fields(df, ["tags", "brand"], limit=1).collect()))
    assert got == [("brand", "X", 2), ("tags", "b", 2)]


def test_page_orders_nulls_last_and_breaks_ties_by_id(spark):
    rows = [("c", 1.0), ("a", None), ("b", 1.0), ("d", 2.0)]
    df = spark.createDataFrame(rows, "product_id string, avg_rating double")
    got = [(r["position"], r["product_id"]) for r in S.search_page(df, [("avg_rating", True)], 1, 2).collect()]
    assert got == [(2, "b"), (3, "c")]


def test_suggest_prefix_rules(spark):
    # Made-up catalog entries for the test.
    rows = [("1", "Light", 5), ("2", "desk light", 3), ("3", "delight", 9), ("4", "Ligero x", None),
            ("5", "Light Desk", 1), ("6", "Lights Desk", 8)]
    products = spark.createDataFrame(rows, "product_id string, name string, rating_count int").withColumn(
        "short_description", F.lit(None).cast("string")).withColumn("department", F.lit("d"))
    from shelfline.operators import suggest as SG

    d = SG.build_dictionary(products)
    assert [r["product_id"] for r in SG.suggest(d, "Lig").collect()] == ["6", "1", "2", "5", "4"]
    assert [r["product_id"] for r in SG.suggest(d, "light de").collect()] == ["2", "5"]
    assert SG.suggest(d, "  ").count() == 0


def test_postings_lookup_equals_scan(spark, sf01):
    from shelfline.operators import index as IX
    from shelfline.sources.tables import read_table

    products = read_table(spark, sf01, "product")
    postings = IX.build_postings(products).persist()
    for field, word in (("name", "light"), ("short_description", "light"), ("short_description", "3.5mm"),
                        ("short_description", "o'clock"), ("name", "lig")):
        by_index = {r[0] for r in IX.products_with_token(postings, field, word).collect()}
        by_scan = {r[0] for r in S.filter_term(products, field, word).select("product_id").collect()}
        assert by_index == by_scan, (field, word)
    postings.unpersist()


def test_search_request_combines_filters_page_and_facets(spark, sf01):
    from shelfline.sources.tables import read_table

    products = read_table(spark, sf01, "product")
    request = S.SearchRequest(
        terms={"short_description": "light"}, exact={"department": ["lighting"]},
        ranges={"price": (None, 250)}, sort=[("price", False)], limit=20,
        facet_fields=["product_tags", "brandname", "department"], range_facet=("avg_rating", 0, 5, 1),
    )
    page, facets = S.run_search(products, request)
    assert rows_of(page.select("position", "product_id", "name", "price")) == sql_rows(sf01, search.MULTI_FILTER_PAGE_SQL)
    assert facets.filter("field = 'avg_rating'").count() == 5
    light = S.SearchRequest(terms={"name": "light"}, sort=[("avg_rating", True)], start=10)
    page, none = S.run_search(products, light)
    assert none is None and rows_of(page) == sql_rows(sf01, search.SEARCH_TERM_PAGE_SQL)


def test_command_line_runs_a_job(spark, sf01, tmp_path):
    from shelfline import cli

    assert "search_exact_filter" in cli.jobs() and "load_product_lines" not in cli.jobs()
    out = str(tmp_path / "exact")
    assert cli.main(["search_exact_filter", sf01, "--out", out]) == 0
    assert rows_of(spark.read.parquet(out)) == sql_rows(sf01, search.EXACT_FILTER_SQL)


def test_stored_completions_equal_suggestions(spark, sf01):
    from shelfline.operators import suggest as SG

    table = index.autocomplete_table(spark, sf01)
    assert rows_of(SG.complete(table, "Lig")) == rows_of(index.suggest_names(spark, sf01))
    assert rows_of(SG.complete(table, "dema", "ending")) == rows_of(index.suggest_names_in_department(spark, sf01))


def test_completion_rules(spark):
    from shelfline.operators import suggest as SG

    d = spark.createDataFrame([
        ("1", "Ab abc", 5, "x", "d"), ("2", "ab", 5, None, None), ("3", "Überlight", 1, None, " d"), ("4", " -- ", 9, None, "d")],
        "product_id string, term string, weight long, payload string, context string")
    got = {(r["context"], r["prefix"], r["position"]): r["product_id"] for r in SG.completions(d, count=1).collect()}
    assert got == {
        (None, "a", 1): "1", (None, "ab", 1): "1", (None, "abc", 1): "1", ("d", "a", 1): "1", ("d", "ab", 1): "1", ("d", "abc", 1): "1",
        **{(c, "überlight"[:n], 1): "3" for c in (None, " d") for n in range(1, 10)}}


@pytest.mark.parametrize("sort", [[("avg_rating", True)], [("name", False), ("avg_rating", True)], []])
def test_next_pages_equal_offset_pages(spark, sort):
    rows = [(f"p{i:02}", [None, "a", "b"][i % 3], [None, 1.5, 4.0, 4.0, float("nan")][i % 5]) for i in range(37)]
    hits = spark.createDataFrame(rows, "product_id string, name string, avg_rating double").repartition(4)
    page = S.search_page(hits, sort, 0, 10).collect()
    for start in (10, 20, 30):
        page = S.next_page(hits, sort, page[-1].asDict(), 10).collect()
        assert repr(page) == repr(S.search_page(hits, sort, start, 10).collect())
    assert len(page) == 7 and S.next_page(hits, sort, page[-1].asDict(), 10).isEmpty()


def test_stored_pages(spark, sf01):
    pages = search.catalog_listing_pages(spark, sf01)
    last = pages.filter("listing is null").agg({"page": "max"}).first()[0]
    found = search.listing_page(pages, None, last).collect()
    assert [r.position for r in found] == list(range(last * 10 - 9, last * 10 - 9 + len(found)))
    assert len(search.listing_page(pages, "lighting", 1).collect()) == 10


def test_typed_search_results(spark, tmp_path):
    """Messages and products are made up."""
    import datetime as dt

    from shelfline import schemas

    def product(i, name, rating):
        return (f"p{i}", name, *[None] * 10, rating, None, None)

    products = [product(0, "Blue Light", 4.0), product(1, "light", 4.0), product(2, "Lights", 5.0), product(3, None, 5.0), product(4, "BLUE", None)]
    products += [product(i, "lamp", i / 10) for i in range(10, 22)]
    typed = ['{"type":"search","q":"Light blue"}', '{"q":"Light blue"}', '{"q":"lamp"}', '{"q":7}', '{"q":"none"}', '{"q":"lamp', None, '{"type":"view"}']
    messages = [("events", 0, i, None, v, dt.datetime(2026, 1, 1)) for i, v in enumerate(typed)]
    spark.createDataFrame(products, schemas.PRODUCT).write.parquet(f"{tmp_path}/product.parquet")
    spark.createDataFrame(messages, schemas.EVENT_MESSAGES).write.parquet(f"{tmp_path}/event_messages.parquet")
    found = {(r.q, r.position): r.product_id for r in index.typed_search_results(spark, str(tmp_path)).collect()}
    assert found == {
        ("Light blue", 1): "p0", ("Light blue", 2): "p1", ("Light blue", 3): "p4", **{("lamp", n): f"p{22 - n}" for n in range(1, 11)}}


def test_few_products_of_a_frequent_token_reach_the_texts(spark):
    """Products are made up: of those with a common token only a first page is joined with typed texts."""
    products = spark.createDataFrame([(f"p{i:03}", "lamp", i % 7 / 2 if i % 5 else None) for i in range(200)], "product_id string, name string, avg_rating double")
    postings = products.selectExpr("'lamp' as token", "product_id").union(spark.createDataFrame([("oak", "p005")], "token string, product_id string"))
    found = sorted(tuple(r) for r in index.best_of_tokens(postings, products, 3).collect())
    assert found == [("lamp", "p006"), ("lamp", "p013"), ("lamp", "p027"), ("oak", "p005")]


def test_histogram_leaves_out_the_upper_end(spark, tmp_path):
    """Products are made up; a rating of exactly 5 lies outside the last bucket."""
    from shelfline import schemas

    ratings = [0.0, 0.99, 1.0, 4.99, 5.0, None]
    rows = [(f"p{i}", "Sky-Blue", *[None] * 10, r, None, None) for i, r in enumerate(ratings)] + [("q", "blueish", *[None] * 10, 3.0, None, None)]
    spark.createDataFrame(rows, schemas.PRODUCT).write.parquet(f"{tmp_path}/product.parquet")
    found = {r.bucket_start: r.hits for r in search.search_blue_histogram(spark, str(tmp_path)).collect()}
    assert found == {0.0: 2, 1.0: 1, 2.0: 0, 3.0: 0, 4.0: 1}
