"""Reading members of JSON message values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_member(body: str, name: str) -> Column:
    """The text member ``name`` of the parsed JSON column ``body``; null if it is missing or no text."""
    value = F.try_variant_get(body, f"$.{name}", "variant")
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(body, f"$.{name}", "string"))
