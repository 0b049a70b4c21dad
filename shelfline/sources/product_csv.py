"""Product update files: parse raw CSV lines into typed product rows.

A line is blank (empty or only spaces, after dropping one trailing carriage
return) and ignored; or valid and parsed; or invalid and quarantined
unchanged. A line is valid when it has exactly 15 well-formed fields in
product column order, the id is a version-1 UUID (stored lower-case), the
numeric fields parse (price rounded half-up to 2 places, exponents allowed),
and each set field is a brace list. An unquoted empty field is null, a quoted
one the empty string; sets become sorted distinct arrays; text is kept as
written.

Parsing is a map-only job of built-in expressions: it scales with the number
of lines and never shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions import csvtext as C
from .records import assemble_records

N_FIELDS = len(schemas.PRODUCT_COLUMNS)
_INT_COLS = {"rating_count"}
_DOUBLE_COLS = {"avg_rating"}
_DECIMAL_COLS = {"price": "decimal(12,2)"}


def _typed(name: str, text: Column) -> tuple[Column, Column]:
    """(value, ok) of one decoded field; ``ok`` is false when the text does not parse."""
    if name == "product_id":
        return F.lower(text), F.coalesce(text.rlike(C.UUID_V1), F.lit(False))
    if name in schemas.PRODUCT_SET_COLUMNS:
        return C.decode_set(text), text.isNull() | C.is_set_literal(text)
    if name in _INT_COLS:
        value = F.when(text.rlike(C.INTEGER_TEXT), text).try_cast("int")
        return value, text.isNull() | value.isNotNull()
    if name in _DOUBLE_COLS:
        value = F.when(text.rlike(C.NUMBER_TEXT), text).try_cast("double")
        return value, text.isNull() | value.isNotNull()
    if name in _DECIMAL_COLS:
        value = F.when(text.rlike(C.NUMBER_TEXT), text).try_cast(_DECIMAL_COLS[name])
        return value, text.isNull() | value.isNotNull()
    return text, F.lit(True)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with a ``status`` of ``blank``, ``valid`` or ``invalid`` and its typed fields.

    Typed fields are meaningful only on ``valid`` rows. The line is split once
    into an array of raw fields; later steps read that column instead of
    repeating the split.
    """
    body = C.drop_trailing_cr(F.col("line"))
    staged = lines.select(
        "file_name",
        "line_no",
        "line",
        C.is_blank(body).alias("_blank"),
        F.when(body.rlike(C.csv_line_pattern(N_FIELDS)), C.split_fields(body)).alias("_raw"),
    )
    texts = staged.select(
        "file_name", "line_no", "line", "_blank", "_raw",
        *[C.decode_field(F.get(F.col("_raw"), i)).alias(f"_t{i}") for i in range(N_FIELDS)],
    )
    values = []
    all_ok = F.col("_raw").isNotNull()
    for i, name in enumerate(schemas.PRODUCT_COLUMNS):
        value, ok = _typed(name, F.col(f"_t{i}"))
        values.append(value.alias(name))
        all_ok = all_ok & F.coalesce(ok, F.lit(False))
    status = F.when(F.col("_blank"), F.lit("blank")).when(all_ok, F.lit("valid")).otherwise(F.lit("invalid"))
    return texts.select("file_name", "line_no", "line", status.alias("status"), *values)


def product_records(lines: DataFrame) -> DataFrame:
    """Numbered lines of product files as records, which span several lines where a quoted field does."""
    starts = F.col("line").rlike('^"?' + C.UUID_V1.removeprefix("^").removesuffix(r"\z") + '"?,')
    return assemble_records(lines, starts, lambda records: classify_lines(records).filter(F.col("status") == "valid"))


def parsed_products(classified: DataFrame) -> DataFrame:
    """Valid lines as typed product rows with their file name and line number.

    Read this from a stored classification (see ``write_classified``): a
    filter on a freshly computed classification would be pushed into the
    parse and repeat it.
    """
    return classified.filter(F.col("status") == "valid").select(
        "file_name", "line_no", *schemas.PRODUCT_COLUMNS
    )


def quarantined_lines(classified: DataFrame) -> DataFrame:
    """Invalid, non-blank lines exactly as stored."""
    return classified.filter(F.col("status") == "invalid").select("file_name", "line_no", "line")


def write_classified(classified: DataFrame, path: str) -> str:
    """Store a classification once, partitioned by status.

    Parsed rows and quarantined lines are then partition-pruned reads of one
    pass over the input.
    """
    classified.write.partitionBy("status").parquet(path)
    return path


def product_lines_csv(products: DataFrame) -> DataFrame:
    """Each product as one headerless CSV line: ``(product_id, line)``.

    Null becomes an empty field; rating and price carry exactly 2 decimals;
    sets are quoted brace lists; text is quoted only when it must be.
    """
    fields = []
    for name in schemas.PRODUCT_COLUMNS:
        if name in schemas.PRODUCT_SET_COLUMNS:
            fields.append(C.encode_set(F.col(name)))
        elif name == "rating_count":
            fields.append(C.encode_number(F.col(name)))
        elif name in ("avg_rating", "price"):
            fields.append(C.encode_number(F.col(name), places=2))
        else:
            fields.append(C.quote_text(F.col(name)))
    return products.select("product_id", F.concat_ws(",", *fields).alias("line"))
