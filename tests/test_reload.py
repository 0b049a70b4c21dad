"""Reloading the shop from CSV files: records over several lines, damaged files, and a full round trip. File contents are made up."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from shelfline import schemas
from shelfline.config import new_run_dir, table_root
from shelfline.plans import reload
from shelfline.sources.product_csv import product_records
from shelfline.sources.sinks import read_current
from shelfline.sources.tables import read_table
from shelfline.sources.text_files import read_numbered_lines
from tests.conftest import rows_of, sql_rows


def pid(i: int) -> str:
    return f"{i:08x}-d62a-11e7-8a11-3b7e91c04d25"


def line(i: int, name: str) -> str:
    return f"{pid(i)},{name},,,,,,,,,,,,,"


def write(folder, **files):
    os.makedirs(folder, exist_ok=True)
    for name, text in files.items():
        with open(os.path.join(folder, f"{name}.csv"), "w", newline="") as out:
            out.write(text)
    return str(folder)


def records(spark, path) -> dict:
    return {(r.file_name, r.line_no): r.line for r in product_records(read_numbered_lines(spark, path)).collect()}


def test_records_span_lines(spark, tmp_path):
    inner = line(9, '""x""')  # a text that looks like a record of its own
    sound = [line(1, "a"), line(2, f'"two\r\n\n lines, {inner}\n{inner}"'), line(3, '"b ""c"""'), line(4, '"x\ny"')]
    path = write(tmp_path / "in", sound="\n".join(sound) + "\n", other=line(5, '"p\nq"') + "\n")
    assert records(spark, path) == {
        ("sound.csv", 1): sound[0], ("sound.csv", 2): sound[1], ("sound.csv", 6): sound[2], ("sound.csv", 7): sound[3],
        ("other.csv", 1): line(5, '"p\nq"')}


def test_damaged_file_keeps_good_records(spark, tmp_path):
    stray = line(2, '12" pipe')
    lines = [line(1, "a"), stray, line(3, "b"), line(4, '"x\ny"'), 'loose "end', line(5, "c"), line(6, '"p\n\nq"'), line(7, '"open')]
    path = write(tmp_path / "in", bad="\n".join(lines), good=line(8, '"m\nn"'))
    catalog = reload.reload_catalog(spark, path)
    assert {r.product_id: r.name for r in catalog.collect()} == {
        pid(1): "a", pid(3): "b", pid(4): "x\ny", pid(5): "c", pid(6): "p\n\nq", pid(8): "m\nn"}
    quarantined = read_current(spark, table_root(spark, "product_update_quarantine")).collect()
    assert sorted((r.line_no, r.line) for r in quarantined) == [(2, stray), (6, 'loose "end'), (11, line(7, '"open'))]


def test_last_record_counts(spark, tmp_path):
    path = write(tmp_path / "in", a="\n".join([line(1, "old"), line(1, "new"), line(2, "a")]), b=line(2, "b") + "\r\n")
    assert {r.product_id: r.name for r in reload.reload_catalog(spark, path).collect()} == {pid(1): "new", pid(2): "b"}
    stock = write(tmp_path / "stock", a="p,local1,5\np,local1,7\n\np,local2,x\np,local3\nq,local07,1\nq,local7,-1\r\n", b='"q",local9,3\r\n')
    assert sorted(tuple(r) for r in reload.reload_stock(spark, stock).collect()) == [("p", "local1", 7), ("q", "local9", 3)]
    bad = read_current(spark, table_root(spark, "stock_file_quarantine")).collect()
    assert sorted(r.record for r in bad) == ["p,local2,x", "p,local3", "q,local07,1", "q,local7,-1\r"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_store_reload(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if not os.path.isdir(root):
        pytest.skip("no such table folder")
    assert rows_of(reload.store_reload(spark, root)) == sql_rows(root, reload.STORE_RELOAD_SQL)


def test_second_reload_changes_nothing(spark, sf001):
    products = read_table(spark, sf001, "product").limit(50)
    odd = (pid(1), 'A\n"name",\r\n', "", None, " ", "x", [], None, "", "''", ["it's", "o\nk"], None, 1.25, None, ["local1"])
    products = products.union(spark.createDataFrame([odd], schemas.PRODUCT))
    stock = spark.createDataFrame([(pid(1), "local1", 4, dt.datetime(2025, 1, 1)), ("gone", "local2", 1, None)], schemas.STOCK_LEVELS)
    files = reload.export_shop(products, stock, new_run_dir(spark, "test_shop"))
    once = rows_of(reload.reload_shop(spark, files))
    assert [r[:15] for r in once] == rows_of(products)
    stored = [rows_of(read_current(spark, table_root(spark, t))) for t in ("postings", "suggest_dictionary", "reloaded_stock")]
    assert len(stored[2]) == 2 and sum(r[15] for r in once) == 4
    assert rows_of(reload.reload_shop(spark, files)) == once
    assert [rows_of(read_current(spark, table_root(spark, t))) for t in ("postings", "suggest_dictionary", "reloaded_stock")] == stored
