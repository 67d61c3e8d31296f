"""Strict JSON typing on top of Spark's VARIANT type.

Spark parses a payload once into a VARIANT; each key's JSON type is then read with
``schema_of_variant``: JSON integers are ``BIGINT``, decimals ``DECIMAL(p,s)``, exponent numbers
``DOUBLE``, ``null`` is ``VOID`` and an absent key is SQL NULL. This keeps the strict typing rules
(``1.0``, ``"1"`` and ``true`` are not integers) inside the JVM, with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

JSON_WS = " \t\n\r"


def with_parsed(df: DataFrame, text: str, name: str) -> DataFrame:
    """Adds ``name``: the column ``text`` as a VARIANT, NULL when it is not one JSON value between optional white space.

    Spark's parser stops after the first complete value and ignores what follows. The text is
    therefore parsed as the first element of an array that the text's own hash closes, which no
    text can hold: anything after the value breaks the array or changes its length.

    The steps are columns of their own, so each runs once and in generated code.
    """
    df = df.withColumn("_end", F.sha2(text, 256))
    df = df.withColumn("_whole", F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), "_end", F.lit('"]'))))
    alone = ((F.try_variant_get("_whole", "$[1]", "string") == F.col("_end"))
             & F.variant_get("_whole", "$[2]", "variant").isNull())
    return computed_once(df, F.when(alone, F.variant_get("_whole", "$[0]", "variant")), name).drop("_end", "_whole")


def computed_once(df: DataFrame, value: Column, name: str) -> DataFrame:
    """Adds ``value`` as ``name`` in a way that later filters don't compute it again.

    It comes out of a one-element generator: a filter on what is derived from a projected column would be pushed
    below the projection, with the column's expression inlined wherever the filter reads it.
    """
    return df.withColumn("_once", value).select("*", F.explode(F.array("_once")).alias(name)).drop("_once")


_KIND_BY_TYPE = {"OBJECT": "object", "ARRAY": "array", "STRING": "string", "BIGINT": "integer",
                 "DECIMAL": "number", "DOUBLE": "number", "FLOAT": "number",
                 "BOOLEAN": "boolean", "VOID": "null"}


def json_kind(variant: Column) -> Column:
    """The JSON type of a VARIANT value: object, array, string, integer, number, boolean, null.

    NULL stands for an absent key (or unparsable text). ``schema_of_variant`` is evaluated once
    and mapped through a lookup, never re-evaluated per branch.
    """
    lookup = F.create_map(*[F.lit(x) for kv in _KIND_BY_TYPE.items() for x in kv])
    token = F.substring_index(F.substring_index(F.schema_of_variant(variant), "<", 1), "(", 1)
    return F.coalesce(F.element_at(lookup, token),
                      F.when(token.isNotNull(), F.lit("other")))


def top_kind(payload: Column, variant: Column) -> Column:
    """JSON type of a parsed document from its first non-blank character (no schema walk)."""
    first = F.substring(F.ltrim(payload, F.lit(JSON_WS)), 1, 1)
    lookup = F.create_map(*[F.lit(x) for kv in {"{": "object", "[": "array", '"': "string",
                                                 "t": "boolean", "f": "boolean",
                                                 "n": "null"}.items() for x in kv])
    return F.when(variant.isNotNull(), F.coalesce(F.element_at(lookup, first), F.lit("number")))


def key(variant: Column, name: str) -> Column:
    """The value of a top-level key as a VARIANT (SQL NULL when absent)."""
    return F.variant_get(variant, f"$.{name}", "variant")


def py_float_repr(x: Column) -> Column:
    """Format a double the way Python's ``repr(float)`` does (shortest round trip).

    Spark prints 1.0E7 where Python prints 10000000.0, and 1.0E-5 where Python prints 1e-05.
    """
    s = x.cast("string")
    ax = F.abs(x)
    plain = F.regexp_replace(F.regexp_replace(x.cast("decimal(38,17)").cast("string"), "0+$", ""),
                             "\\.$", ".0")
    mant = F.regexp_replace(F.regexp_extract(s, "^(-?[0-9.]+)E", 1), "\\.0$", "")
    exp = F.regexp_extract(s, "E(-?[0-9]+)$", 1).cast("int")
    sci = F.format_string("%se%s%02d", mant, F.when(exp < 0, "-").otherwise("+"), F.abs(exp))
    return (F.when(x.isNull(), F.lit(None).cast("string"))
            .when(~s.contains("E"), s)
            .when((ax >= 1e-4) & (ax < 1e16), plain)
            .otherwise(sci))
