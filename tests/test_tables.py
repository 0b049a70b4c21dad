import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfline.operators import stock as ST
from shelfline.plans import shoppers, stock
from tests.conftest import rows_of, sql_rows

ORACLES = {
    stock.stock_load: stock.CURRENT_STOCK_SQL,
    stock.stock_quarantine: stock.STOCK_QUARANTINE_SQL,
    stock.stock_csv_export: stock.STOCK_CSV_EXPORT_SQL,
    stock.stock_for_product: stock.STOCK_FOR_PRODUCT_SQL,
    stock.stock_location_refresh: stock.STOCK_LOCATION_REFRESH_SQL,
    shoppers.customer_email_view: shoppers.EMAIL_VIEW_SQL,
    shoppers.shared_email_accounts: shoppers.SHARED_EMAILS_SQL,
    shoppers.customer_addresses: shoppers.ADDRESSES_SQL,
}


@pytest.mark.parametrize("job", list(ORACLES), ids=lambda j: j.__name__)
def test_table_jobs_match_expected_sql(spark, sf01, job):
    assert rows_of(job(spark, sf01)) == sql_rows(sf01, ORACLES[job])


T0 = dt.datetime(2025, 1, 1)


def test_stock_load_rules(spark):
    rows = [
        ("p", "local1", 5, T0), ("p", "local1", 7, T0 + dt.timedelta(days=1)),  # later snapshot wins
        ("p", "local2", 3, T0), ("p", "local2", 9, T0),  # same time: greater quantity
        ("p", "local3", None, T0), ("p", "local4", -1, T0), ("p", "local05", 1, T0),
        ("p", " local6", 1, T0), ("p", "LOCAL7", 1, T0), ("p", "local100", 1, T0),
        ("p", "local99", 0, T0), ("p", "local99", 0, T0),
    ]
    df = spark.createDataFrame(rows, "product_id string, location string, quantity int, updated_at timestamp_ntz")
    current = {r["location"]: r["quantity"] for r in ST.current_stock(df).collect()}
    assert current == {"local1": 7, "local2": 9, "local99": 0}
    assert ST.rejected_stock(df).count() == 6
    assert ST.valid_stock(df).count() + ST.rejected_stock(df).count() == len(rows)


def test_generated_stock_is_repeatable_across_partitionings(spark, sf01):
    from shelfline.sources.tables import read_table

    products = read_table(spark, sf01, "product").select("product_id")
    a = ST.generate_stock(products, seed=3)
    b = ST.generate_stock(products.repartition(7), seed=3)
    assert a.count() == products.count() * 100
    assert rows_of(a) == rows_of(b)
    q = a.agg(F.min("quantity"), F.max("quantity")).first()
    assert q[0] >= 0 and q[1] <= 100
    assert rows_of(ST.generate_stock(products, seed=4)) != rows_of(a)


def test_numbered_lines_from_files(spark):
    import os
    import tempfile

    folder = tempfile.mkdtemp(prefix="lines-")
    # Made-up update files for the test; the second has a carriage return and a blank line.
    files = {"product_20250101_000.csv": ["a,b", "c,d", "e"], "product_20250102_000.csv": ["x\r", "", "y", "z"]}
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w", newline="") as fh:
            fh.write("\n".join(lines) + "\n")
    from shelfline.sources.text_files import read_product_update_files

    got = sorted(tuple(r) for r in read_product_update_files(spark, folder).collect())
    want = sorted((name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines))
    assert got == want
    # Many splits per file: line numbers still follow file order.
    files["product_20250103_000.csv"] = [f"line {i:05d}" + ("," * (i % 7)) for i in range(3000)]
    with open(os.path.join(folder, "product_20250103_000.csv"), "w", newline="") as fh:
        fh.write("\n".join(files["product_20250103_000.csv"]) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        numbered = read_product_update_files(spark, folder)
        assert numbered.rdd.getNumPartitions() > 10
        got = sorted(tuple(r) for r in numbered.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = sorted((name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines))
    assert got == want


def test_lookup_by_key_literals_and_table(spark, sf01):
    from shelfline.operators.lookup import lookup_by_key
    from shelfline.sources.tables import read_table

    stock_rows = read_table(spark, sf01, "stock_levels")
    one = lookup_by_key(stock_rows, {"product_id": stock.LOOKUP_PRODUCT})
    assert one.count() == stock_rows.filter(F.col("product_id") == stock.LOOKUP_PRODUCT).count() > 0
    keys = stock_rows.select("product_id", "location").limit(5)
    assert lookup_by_key(stock_rows, keys).select("product_id", "location").distinct().count() == 5


def test_stock_csv_export_reads_back(spark, sf01):
    import tempfile

    from shelfline.sources.text_files import read_stock_csv

    folder = tempfile.mkdtemp(prefix="stock-csv-")
    current = stock.current_stock(spark, sf01)
    stock.stock_csv_export(spark, sf01).select("line").write.mode("overwrite").text(f"{folder}/out")
    back = read_stock_csv(spark, f"{folder}/out")
    assert rows_of(back) == rows_of(current.select("product_id", "location", "quantity"))


def test_published_versions_stay_readable(spark):
    from shelfline.config import new_run_dir
    from shelfline.sources.sinks import current_record, publish_table, read_current

    root = new_run_dir(spark, "test_versions")
    assert current_record(spark, root) is None
    first = publish_table(spark.range(3).withColumnRenamed("id", "k"), root, sort_by=["k"])
    second = publish_table(spark.range(5).withColumnRenamed("id", "k"), root, sort_by=["k"], through_batch=7)
    assert read_current(spark, root).count() == 5
    assert current_record(spark, root) == (second, 7)
    assert spark.read.parquet(first).count() == 3  # the previous version is untouched


def test_enrich_options(spark):
    import datetime as dt

    from shelfline.operators import events as EV

    rows = [("events", 1, 5, "k", "v", dt.datetime(2024, 3, 15, 10, 20, 30, 500000), "view")]
    df = spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset long, msg_key string,"
                                     " msg_value string, msg_time timestamp_ntz, kind string")
    r = EV.enrich(df, type_col="kind", month_from_zero=False).first()
    assert (r["year"], r["month"], r["day"], r["hour"], r["minute"], r["second"]) == (2024, 3, 15, 10, 20, 30)
    assert r["record_type_code"] == "view"
    assert EV.enrich(df).first()["month"] == 2
