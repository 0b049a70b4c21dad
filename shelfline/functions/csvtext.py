"""CSV text as Spark column expressions: validate, split, decode and encode.

Product update files are headerless CSV: comma separated, double-quote
quoting with ``""`` for a quote inside a quoted field. A set is a brace list
of single-quoted items with ``''`` for a quote inside, such as
``{'a','o''k'}``; ``{}`` is empty.

Everything here is a regular expression or string function evaluated by
Spark, so parsing runs inside whole-stage code generation with no Python in
the hot path. Patterns use possessive quantifiers so long fields never
backtrack.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV field: a quoted field with "" inside, or an unquoted run with no comma or quote.
CSV_FIELD = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
# One field, found at the line start or right after a separator; group 1 is the raw field.
CSV_FIELD_AT_SEPARATOR = r'(?<=^|,)("(?:[^"]++|"")*+"|[^,"]*+)'
# A set literal: {} or {'a','b'} with '' for a quote inside an item.
SET_LITERAL = r"^\{(?:'(?:[^']++|'')*+'(?:,'(?:[^']++|'')*+')*+)?\}\z"
SET_ITEM = r"'((?:[^']++|'')*+)'"
# A version-1 UUID in 8-4-4-4-12 hex digits, any case.
UUID_V1 = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
NUMBER_TEXT = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def csv_line_pattern(n_fields: int) -> str:
    """A pattern that matches a whole line of exactly ``n_fields`` well-formed fields."""
    return "^" + CSV_FIELD + "(?:," + CSV_FIELD + "){" + str(n_fields - 1) + r"}\z"


def drop_trailing_cr(line) -> Column:
    """The line without one trailing carriage return."""
    col = _col(line)
    return F.when(col.endswith("\r"), col.substr(F.lit(1), F.length(col) - 1)).otherwise(col)


def is_blank(line) -> Column:
    """Empty or only spaces."""
    return _col(line).rlike(r"^ *\z")


def split_fields(line) -> Column:
    """Raw fields of a line already known to be well formed, quotes still on."""
    return F.regexp_extract_all(_col(line), F.lit(CSV_FIELD_AT_SEPARATOR), 1)


def decode_field(raw) -> Column:
    """A raw field as text: quoted -> unquoted with "" as ", empty unquoted -> null."""
    col = _col(raw)
    inner = F.replace(col.substr(F.lit(2), F.length(col) - 2), F.lit('""'), F.lit('"'))
    return F.when(col.startswith('"'), inner).when(col == "", F.lit(None).cast("string")).otherwise(col)


def is_set_literal(text) -> Column:
    return _col(text).rlike(SET_LITERAL)


def decode_set(text) -> Column:
    """Items of a set literal as a sorted, distinct array (null stays null)."""
    items = F.regexp_extract_all(_col(text), F.lit(SET_ITEM), 1)
    items = F.transform(items, lambda s: F.replace(s, F.lit("''"), F.lit("'")))
    return F.array_sort(F.array_distinct(items))


def quote_text(value) -> Column:
    """A text value as a CSV field: null -> empty; quoted when it needs to be."""
    col = _col(value)
    needs = (
        col.contains(",")
        | col.contains('"')
        | col.contains("\r")
        | col.contains("\n")
        | (col == "")
        | col.startswith(" ")
        | col.endswith(" ")
    )
    quoted = F.concat(F.lit('"'), F.replace(col, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(col.isNull(), F.lit("")).when(needs, quoted).otherwise(col)


def encode_set(values) -> Column:
    """An array as a quoted brace list in array order: ``"{'a','b'}"``; null -> empty."""
    col = _col(values)
    items = F.transform(col, lambda s: F.concat(F.lit("'"), F.replace(s, F.lit("'"), F.lit("''")), F.lit("'")))
    literal = F.concat(F.lit("{"), F.array_join(items, ","), F.lit("}"))
    return F.when(col.isNull(), F.lit("")).otherwise(
        F.concat(F.lit('"'), F.replace(literal, F.lit('"'), F.lit('""')), F.lit('"'))
    )


def encode_number(value, places: int | None = None) -> Column:
    """A number as plain decimal text (fixed ``places`` when given); null -> empty."""
    col = _col(value)
    if places is None:
        text = col.cast("string")
    else:
        text = col.cast(f"decimal(38,{places})").cast("string")
    return F.coalesce(text, F.lit(""))
