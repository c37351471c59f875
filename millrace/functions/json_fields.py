"""Typed access to fields of JSON text that tells absent, null and wrongly typed values apart.

The payload is parsed once into a ``VARIANT``. ``kind`` of a field is then:

* null -- the key is absent (or the payload is not a JSON object);
* ``'null'`` -- the key holds JSON null;
* ``'number'``, ``'string'``, ``'boolean'``, ``'array'``, ``'object'`` otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (Java's \p{IsWhite_Space}), for blank tests and trimming.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
# Plain decimal or exponent text, optionally signed: the only number text accepted.
NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Signed digits: the only integer text accepted.
INTEGER_TEXT = r"^[+-]?[0-9]+$"


def parse(text: Column) -> Column:
    """The payload as a variant; null when it is not valid JSON."""
    return F.try_parse_json(text)


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def field(v: Column, name: str) -> Column:
    """The raw variant value of a top-level key (SQL null when absent)."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def kind(v: Column, name: str) -> Column:
    return kind_of(F.schema_of_variant(field(v, name)))


def kind_of(t: Column) -> Column:
    """The kind of a field whose variant type is ``t``."""
    return (F.when(t.isNull(), F.lit(None).cast("string"))
            .when(t == "VOID", "null")
            .when(t == "STRING", "string")
            .when(t == "BOOLEAN", "boolean")
            .when(t.startswith("ARRAY"), "array")
            .when(t.startswith("OBJECT"), "object")
            .otherwise("number"))


def text_of(v: Column, raw: Column, name: str) -> Column:
    """A field as text: strings unquoted, numbers as written in the payload, other JSON as JSON."""
    return text_as(kind(v, name), field(v, name), raw, name)


def text_as(k: Column, value: Column, raw: Column, name: str) -> Column:
    """``text_of`` a field whose kind ``k`` and variant ``value`` are known."""
    return (F.when(k == "string", F.try_variant_get(value, "$", "string"))
            .when(k == "number", F.get_json_object(raw, f"$.{name}"))
            .when(k.isin("boolean", "array", "object"), F.to_json(value)))


def trim_space(s: Column) -> Column:
    """Remove leading and trailing Unicode white space (tabs and no-break spaces included)."""
    return F.regexp_replace(s, _EDGE_SPACE, "")


def is_blank(s: Column) -> Column:
    """Null-safe: true when ``s`` is empty or only Unicode white space."""
    return F.coalesce(trim_space(s) == "", F.lit(False))


def as_double(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "double")


def as_decimal(v: Column, name: str, spec: str = "decimal(38,10)") -> Column:
    return F.try_variant_get(v, f"$.{name}", spec)


def issues_array(*items: Column) -> Column:
    """Ordered issue list from optional entries (null entries are dropped)."""
    return F.array_compact(F.array(*items))
