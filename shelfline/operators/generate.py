"""Synthetic catalog data for load and search tests.

Every value is a hash of (seed, row key, column, position), so the same keys
and seed give the same rows whatever the partitioning or cluster size. All
randomness is built-in ``xxhash64``; nothing runs in Python per row.

Distributions: name one word of 4-8 letters; brand a word plus a company
suffix; description 0-20 words of 2-12 letters; department one word of 6-20
letters; document path 8 letters + ``.pdf``; 0-5 images and 0-5 videos of 8
letters; sku and upc 4-8 letters; 0-10 tags of 8 letters; rating count
0-10,000; average rating in [0, 5) and price in [0, 1000), both to 2 places;
each location ``local0..local<locations-1>`` listed with probability 1/2.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schemas

# Company suffixes appended to generated brand words.
BRAND_SUFFIXES = [" Labs", " & Co.", " Goods", " Supplies", " Home", " Outfitters", " Works", " Trading"]


def _h(seed: int, key: Column, name: str, *more: Column) -> Column:
    return F.xxhash64(F.lit(seed), key, F.lit(name), *more)


def _int_between(h: Column, lo: int, hi: int) -> Column:
    return (F.lit(lo) + F.pmod(h, F.lit(hi - lo + 1))).cast("int")


def _word(seed: int, key: Column, name: str, lo: int, hi: int, *more: Column) -> Column:
    length = _int_between(_h(seed, key, name + ":len", *more), lo, hi)
    letters = F.transform(
        F.array_repeat(F.lit(0), length),
        lambda _x, j: F.char(F.lit(97) + F.pmod(_h(seed, key, name, *more, j), F.lit(26))),
    )
    return F.array_join(letters, "")


def _words(seed: int, key: Column, name: str, lo: int, hi: int, wlo: int, whi: int) -> Column:
    count = _int_between(_h(seed, key, name + ":count"), lo, hi)
    return F.transform(F.array_repeat(F.lit(0), count), lambda _x, i: _word(seed, key, name, wlo, whi, i))


def _hex(value: Column, digits: int) -> Column:
    return F.lpad(F.lower(F.hex(value)), digits, "0")


def time_uuid(seed: int, key: Column) -> Column:
    """A version-1 UUID layout from 128 hashed bits: lower-case 8-4-4-4-12 hex."""
    a = _h(seed, key, "uuid:a")
    b = _h(seed, key, "uuid:b")
    return F.concat_ws(
        "-",
        _hex(a.bitwiseAND(F.lit(0xFFFFFFFF)), 8),
        _hex(F.shiftright(a, 32).bitwiseAND(F.lit(0xFFFF)), 4),
        F.concat(F.lit("1"), _hex(F.shiftright(a, 48).bitwiseAND(F.lit(0xFFF)), 3)),
        _hex(b.bitwiseAND(F.lit(0x3FFF)).bitwiseOR(F.lit(0x8000)), 4),
        _hex(F.shiftright(b, 16).bitwiseAND(F.lit(0xFFFFFFFFFFFF)), 12),
    )


def _two_places(h: Column, upper: int) -> Column:
    """Uniform in [0, upper) on a 1e-6 grid, rounded half-up to 2 places."""
    scaled = F.pmod(h, F.lit(upper * 1_000_000)).cast("decimal(20,0)") / F.lit(1_000_000).cast("decimal(20,0)")
    return F.round(scaled, 2).cast("decimal(12,2)")


def sorted_distinct(values: Column) -> Column:
    return F.array_sort(F.array_distinct(values))


def generate_products(keys: DataFrame, seed: int, locations: int = 100, key: str = "id") -> DataFrame:
    """One synthetic product per row of ``keys`` (column ``key`` must be unique)."""
    k = F.col(key).cast("string")
    brand = F.concat(
        F.initcap(_word(seed, k, "brand", 4, 9)),
        F.element_at(F.array(*[F.lit(s) for s in BRAND_SUFFIXES]),
                     _int_between(_h(seed, k, "brand:suffix"), 1, len(BRAND_SUFFIXES))),
    )
    located = F.filter(
        F.transform(F.array_repeat(F.lit(0), F.lit(locations)), lambda _x, i: i),
        lambda i: F.pmod(_h(seed, k, "location", i), F.lit(2)) == 0,
    )
    cols = {
        "product_id": time_uuid(seed, k),
        "name": _word(seed, k, "name", 4, 8),
        "brandname": brand,
        "short_description": F.array_join(_words(seed, k, "description", 0, 20, 2, 12), " "),
        "department": _word(seed, k, "department", 6, 20),
        "long_description_path": F.concat(_word(seed, k, "document", 8, 8), F.lit(".pdf")),
        "image_paths": sorted_distinct(F.transform(_words(seed, k, "image", 0, 5, 8, 8), lambda w: F.concat(w, F.lit(".png")))),
        "video_paths": sorted_distinct(F.transform(_words(seed, k, "video", 0, 5, 8, 8), lambda w: F.concat(w, F.lit(".mp4")))),
        "sku": _word(seed, k, "sku", 4, 8),
        "upc": _word(seed, k, "upc", 4, 8),
        "product_tags": sorted_distinct(_words(seed, k, "tag", 0, 10, 8, 8)),
        "rating_count": _int_between(_h(seed, k, "rating_count"), 0, 10_000),
        "avg_rating": _two_places(_h(seed, k, "avg_rating"), 5).cast("double"),
        "price": _two_places(_h(seed, k, "price"), 1000),
        "location_with_stock": F.array_sort(F.transform(located, lambda i: F.concat(F.lit("local"), i.cast("string")))),
    }
    return keys.select(*[cols[c].cast(schemas.PRODUCT[c].dataType).alias(c) for c in schemas.PRODUCT_COLUMNS])
