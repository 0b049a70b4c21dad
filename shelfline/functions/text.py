"""Search tokens.

A token is a lower-cased word: a maximal run of Unicode letters, marks,
digits and underscores, where an apostrophe, period or colon between two
letters, or a period, comma, semicolon or apostrophe between two digits,
stays inside the word. So ``Light-weight`` gives ``light`` and ``weight``,
``3.5mm`` and ``1,000`` stay whole, and ``U.S.A.`` gives ``u.s.a``.

Data and query text go through the same expression, evaluated by Spark, so a
query literal is tokenized exactly like the stored text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expression for one token (applied to lower-cased text):
# letter runs joined by ' ’ . : ; digit runs joined by ' ’ . , ; ; underscores.
TOKEN_PATTERN = r"(?:[\p{L}\p{M}]+(?:['’.:][\p{L}\p{M}]+)*|\p{N}+(?:['’.,;]\p{N}+)*|_+)+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text) -> Column:
    """Array of the tokens of ``text`` in order, repeats kept; null for null."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(TOKEN_PATTERN), 0)


def query_tokens(text: str) -> Column:
    """Tokens of a query literal, as a constant array expression."""
    return tokens(F.lit(text))


def has_any_token(field, text: str) -> Column:
    """True when ``field`` has any token of ``text`` as a whole token.

    A cheap substring test runs first and short-cuts most rows before the
    regular expression tokenizes the field.
    """
    col = _col(field)
    qt = query_tokens(text)
    cheap = F.exists(qt, lambda t: F.lower(col).contains(t))
    return F.coalesce(cheap & F.arrays_overlap(tokens(col), qt), F.lit(False))


def has_token(field, word: str) -> Column:
    """True when ``field`` contains the single token ``word`` (null -> False)."""
    return has_any_token(field, word)
