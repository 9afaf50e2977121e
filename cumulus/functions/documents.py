"""Access to JSON documents held in string columns, through Spark's ``variant`` type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_document(text: Column) -> Column:
    """Parse JSON text once into a ``variant``; NULL for invalid JSON or a repeated key.

    The parser stops after the first value, so the text is wrapped in an array
    that closes with the text's own hash: only a text that is one whole value
    leaves the hash in second place.
    """
    mark = F.xxhash64(text)
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    whole = F.try_variant_get(wrapped, "$[1]", "long") == mark
    return F.when(whole, F.try_variant_get(wrapped, "$[0]", "variant"))


def json_field(doc: Column, path: str, dtype: str = "variant") -> Column:
    """Value at a JSON path such as ``$.weather[0].main``, cast to ``dtype``.

    NULL when the path is absent or the value cannot be cast. With the default
    ``variant`` type a present JSON null stays distinguishable from an absent
    key (see ``is_json_null``).
    """
    return F.try_variant_get(doc, path, dtype)


def is_json_null(value: Column) -> Column:
    """True when a present ``variant`` value is JSON null; False when absent or not null."""
    return F.coalesce(F.is_variant_null(value), F.lit(False))
