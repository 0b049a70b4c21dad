import decimal
import re

import pytest
from pyspark.sql import functions as F

from shelfline import schemas
from shelfline.plans import catalog
from shelfline.sources import product_csv
from shelfline.sources.tables import read_table
from tests.conftest import data_dir, norm, rows_of

UUID1 = re.compile(r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}")
INT = re.compile(r"[+-]?[0-9]+")
NUM = re.compile(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")
SET = re.compile(r"\{(?:'(?:[^']|'')*'(?:,'(?:[^']|'')*')*)?\}")


def split_csv(body):
    """Strict CSV split: None when a quote is out of place."""
    fields, i, n = [], 0, len(body)
    while True:
        if i < n and body[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if body[j] == '"':
                    if j + 1 < n and body[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(body[j])
                j += 1
            fields.append(("".join(buf), True))
        else:
            j = i
            while j < n and body[j] not in ',"':
                j += 1
            if j < n and body[j] == '"':
                return None
            fields.append((body[i:j], False))
        i = j
        if i == n:
            return fields
        if body[i] != ",":
            return None
        i += 1
        if i == n:
            fields.append(("", False))
            return fields


def parse_line(line):
    """('blank'|'invalid'|'valid', values) by the loader's rules, written independently."""
    body = line[:-1] if line.endswith("\r") else line
    if re.fullmatch(" *", body):
        return "blank", None
    fields = split_csv(body)
    if fields is None or len(fields) != 15:
        return "invalid", None
    texts = [None if (t == "" and not quoted) else t for t, quoted in fields]
    out = []
    for name, t in zip(schemas.PRODUCT_COLUMNS, texts):
        if name == "product_id":
            if t is None or not UUID1.fullmatch(t):
                return "invalid", None
            out.append(t.lower())
        elif name in schemas.PRODUCT_SET_COLUMNS:
            if t is None:
                out.append(None)
            elif not SET.fullmatch(t):
                return "invalid", None
            else:
                items = [m.replace("''", "'") for m in re.findall(r"'((?:[^']|'')*)'", t)]
                out.append(sorted(set(items), key=lambda s: s.encode("utf-8")))
        elif name == "rating_count":
            if t is not None and (not INT.fullmatch(t) or not -2**31 <= int(t) < 2**31):
                return "invalid", None
            out.append(None if t is None else int(t))
        elif name in ("avg_rating", "price"):
            if t is not None and not NUM.fullmatch(t):
                return "invalid", None
            if t is None:
                out.append(None)
            elif name == "avg_rating":
                out.append(float(t))
            else:
                d = decimal.Decimal(t).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
                if abs(d) >= 10**10:
                    return "invalid", None
                out.append(d)
        else:
            out.append(t)
    return "valid", out


def _classify(spark, rows):
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    return product_csv.classify_lines(lines)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_loader_matches_independent_parser(spark, folder):
    lines = read_table(spark, data_dir(folder), "product_lines").collect()
    expected_valid, expected_invalid = [], []
    for r in lines:
        status, values = parse_line(r["line"])
        if status == "valid":
            expected_valid.append(tuple(norm(x) for x in [r["file_name"], r["line_no"], *values]))
        elif status == "invalid":
            expected_invalid.append((r["file_name"], r["line_no"], r["line"]))
    version = catalog.load_product_lines(spark, data_dir(folder))
    assert rows_of(catalog.parsed_rows(spark, version)) == sorted(expected_valid, key=repr)
    assert rows_of(catalog.quarantine_rows(spark, version)) == sorted(expected_invalid, key=repr)
    assert len(expected_valid) > 0 and len(expected_invalid) > 0


def test_loader_edge_cases(spark):
    good = ("00000001-0000-1000-8000-000000000001,light,Acme,{desc},ending,a.pdf,{sets},\"{{}}\","
            "abcd,efgh,\"{{'t'}}\",812,{rating},{price},\"{{'local2','local10'}}\"")

    def line(desc="a lamp", sets="\"{'b','a','a'}\"", rating="4.25", price="19.99"):
        return good.format(desc=desc, sets=sets, rating=rating, price=price)

    rows = [
        ("f", 1, line()),
        ("f", 2, line(sets="\"{'o''k','x,y'}\"")),
        ("f", 3, line(sets="")),
        ("f", 4, line(desc='""')),
        ("f", 5, line(desc="")),
        ("f", 6, line(price="1e3")),
        ("f", 7, line(price="1.005")),
        ("f", 8, line(price="abc")),
        ("f", 9, line(price="12,50")),
        ("f", 10, line() + "\r"),
        ("f", 11, "   "),
        ("f", 12, line().upper().replace("{'", "{'")),
        ("f", 13, "product_id,name,brandname,short_description,department"),
        ("f", 14, line(desc='a "quoted" word')),
        ("f", 15, line(price="-5")),
        ("f", 16, line(rating="")),
    ]
    got = {r["line_no"]: r for r in _classify(spark, rows).collect()}
    assert got[1]["status"] == "valid" and got[1]["image_paths"] == ["a", "b"]
    assert got[2]["image_paths"] == ["o'k", "x,y"]
    assert got[3]["status"] == "valid" and got[3]["image_paths"] is None
    assert got[4]["short_description"] == "" and got[5]["short_description"] is None
    assert got[6]["price"] == decimal.Decimal("1000.00")
    assert got[7]["price"] == decimal.Decimal("1.01")
    assert got[8]["status"] == "invalid" and got[9]["status"] == "invalid"
    assert got[10]["status"] == "valid"
    assert got[11]["status"] == "blank"
    assert got[12]["status"] == "valid" and got[12]["product_id"] == "00000001-0000-1000-8000-000000000001"
    assert got[13]["status"] == "invalid" and got[14]["status"] == "invalid"
    assert got[15]["price"] == decimal.Decimal("-5.00")
    assert got[16]["status"] == "valid" and got[16]["avg_rating"] is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_export_then_load_is_identity(spark, folder):
    products = read_table(spark, data_dir(folder), "product")
    lines = product_csv.product_lines_csv(products).select(
        F.lit("export.csv").alias("file_name"), F.monotonically_increasing_id().alias("line_no"), "line"
    )
    classified = product_csv.classify_lines(lines).persist()
    assert classified.filter(F.col("status") != "valid").count() == 0
    back = classified.select(*schemas.PRODUCT_COLUMNS)
    assert rows_of(back) == rows_of(products)


def test_catalog_upsert_matches_ordered_replay(spark, sf01):
    version = catalog.load_product_lines(spark, sf01)
    updates = catalog.parsed_rows(spark, version).collect()
    expected = {r["product_id"]: tuple(r) for r in read_table(spark, sf01, "product").collect()}
    for r in sorted(updates, key=lambda r: (r["file_name"], r["line_no"])):
        expected[r["product_id"]] = tuple(r[c] for c in schemas.PRODUCT_COLUMNS)
    got = catalog.product_catalog_upsert(spark, sf01)
    assert got.columns == schemas.PRODUCT_COLUMNS
    assert rows_of(got) == sorted((tuple(norm(x) for x in v) for v in expected.values()), key=repr)
    # Applying the same lines again changes nothing.
    again = catalog.upserted_catalog(got, catalog.parsed_rows(spark, version))
    assert rows_of(again) == rows_of(got)
