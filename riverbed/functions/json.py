"""JSON column expressions.

Two decoders are used side by side:

* ``json_text_map`` parses an object into ``map<string,string>``: strings
  unquoted, other values as compact JSON text.
* ``json_value`` parses into a ``variant``, which keeps JSON types, for the
  places where a member must be text, an integer or an object.

Spark's readers accept text after a complete value. Both decoders therefore
parse the value as the first element of an array that a marker ends: the marker
is only found where it belongs if the value is one whole JSON value. It is a hash
of the value, so no value can hold its own. Where an object repeats a member name,
the last value counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


# A string, or a whole number in JSON's spelling.
STRING_OR_NUMBER = (r'("[^"\\]*+(?:\\.[^"\\]*+)*+")'
                    r"|(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]++)?+(?![-+.0-9eE]))")


def _marker(text: Column) -> Column:
    return F.hex(F.xxhash64(text))


def _marked_numbers(text: Column) -> Column:
    """JSON text whose numbers are strings that begin with the character U+0001, so their spelling survives a parse."""
    marked = F.replace(F.regexp_replace(text, STRING_OR_NUMBER, "$1\x01$2\x02"), F.lit("\x01\x02"), F.lit(""))
    return F.replace(F.replace(marked, F.lit("\x01"), F.lit('"\\u0001')), F.lit("\x02"), F.lit('"'))


def _last_values(fields: Column) -> Column:
    """A parsed map without repeated keys, each with its last value."""
    names = F.array_distinct(F.map_keys(fields))

    def last(name: Column) -> Column:
        return F.element_at(F.filter(F.map_entries(fields), lambda e: e["key"] == name), -1)["value"]

    return F.when(F.size(names) < F.size(fields), F.map_from_arrays(names, F.transform(names, last))).otherwise(fields)


def json_text_map(col: Column, numbers_as_written: bool = False) -> Column:
    """Top-level members as text; null unless the value is a JSON object.

    Numbers come in their usual spelling (75.00 as 75.0), or with ``numbers_as_written`` as they stand in the text.
    """
    text = col
    if numbers_as_written:
        # Only decimals and exponents have several spellings.
        text = F.when(col.rlike(r"[0-9][.eE]") & ~col.contains("\\u0001"), _marked_numbers(col)).otherwise(col)
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(',{"'), _marker(col), F.lit('":""}]')),
                         "array<map<string,string>>", STRICT)
    # A filter over a one-element array tests the parsed value without parsing it again.
    whole = F.filter(F.array(parsed), lambda a: (F.size(a) == 2) & F.map_contains_key(F.get(a, F.lit(1)), _marker(col)))
    fields = F.get(F.transform(whole, lambda a: _last_values(F.get(a, F.lit(0)))), F.lit(0))
    if numbers_as_written:
        fields = F.transform_values(fields, lambda _k, v: F.when(v.startswith("\x01"), F.substring(v, 2, 2**31 - 1)).when(
            v.contains('"\\u0001'), F.regexp_replace(v, r'"\\u0001([^"]*)"', "$1")).otherwise(v))
    return fields


def json_value(col: Column) -> Column:
    """Typed parse of a value and the marker after it; null for text that is not JSON.
    Read it with ``json_member``, and test it with ``holds_object``."""
    return F.try_parse_json(F.concat(F.lit("["), col, F.lit(',"'), _marker(col), F.lit('"]')))


def json_member(v: Column, name: str) -> Column:
    """A top-level member of a parsed value, as a variant; null where it is absent."""
    return F.try_variant_get(v, f"$[0]['{name}']", "variant")


def holds_object(v: Column, text: Column) -> Column:
    """True when ``text``, parsed as ``v``, is one JSON object and nothing else."""
    return F.coalesce(text.rlike(r"^\s*\{") & (F.try_variant_get(v, "$[1]", "string") == _marker(text)), F.lit(False))


def variant_type(v: Column) -> Column:
    """JSON type name of a variant: STRING, BIGINT, DECIMAL(p,s), DOUBLE,
    BOOLEAN, VOID, OBJECT<...>, ARRAY<...>; null for a missing value."""
    return F.schema_of_variant(v)


def is_variant_object(v: Column) -> Column:
    # Naming the whole type would describe every member.
    return F.try_variant_get(v, "$", "struct<>").isNotNull()


def is_variant_string(v: Column) -> Column:
    return F.coalesce(variant_type(v) == "STRING", F.lit(False))


def is_variant_integer(v: Column) -> Column:
    return F.coalesce(variant_type(v).isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit(False))


def variant_as_string(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def _rendered(t: Column, js: Column, v: Column) -> Column:
    """A JSON value as text: strings unquoted, booleans true/false, integers in
    plain digits, other numbers in shortest round-trip form (a whole float keeps
    '.0'), objects and arrays as compact JSON, null as null."""
    digits = F.length(F.regexp_replace(js, r"^-?0*\.?0*|\.", ""))
    whole_float = t.startswith("DECIMAL") & ~js.contains(".") & (F.length(js) < 19)
    return (F.when(v.isNull() | (t == "VOID"), F.lit(None).cast("string"))
            .when(t == "STRING", variant_as_string(v))
            .when(whole_float, F.concat(js, F.lit(".0")))
            .when(t.startswith("DECIMAL") & js.contains(".") & (digits > 15), _shortest(v, js))
            .otherwise(js))


def _shortest(v: Column, js: Column) -> Column:
    """The fewest decimals that read back to the same double, without an exponent."""
    plain = F.try_variant_get(v, "$", "double").cast("string").try_cast("decimal(38,18)").cast("string")
    shortest = F.regexp_replace(F.regexp_replace(plain, "0+$", ""), r"\.$", ".0")
    return F.when(shortest.cast("double") == F.try_variant_get(v, "$", "double"), shortest).otherwise(js)


def variant_text_map(v: Column) -> Column:
    """Object members as a text map rendered as by ``_rendered``;
    null when the variant is not an object. Each member's type and JSON text
    are computed once."""
    entries = F.try_variant_get(v, "$", "map<string,variant>")
    typed = F.transform_values(entries, lambda _k, x: F.struct(
        variant_type(x).alias("t"), F.to_json(x).alias("js"), x.alias("v")))
    return F.transform_values(typed, lambda _k, e: _rendered(e["t"], e["js"], e["v"]))


def keep_where(df: DataFrame, parts: Column, predicate) -> DataFrame:
    """Rows whose ``parts`` struct passes ``predicate``, with the struct's fields
    as columns next to the other columns.

    A plain filter on parsed JSON is pushed below the projection that parses
    it, and the parse is then repeated for every reference in the condition.
    Filtering a one-element array and exploding it keeps the parse in one
    projection, evaluated once per row.
    """
    return df.select("*", F.inline(F.filter(F.array(parts), predicate)))


def int_text(col: Column, kind: str = "int") -> Column:
    """Integer from text of an optional sign and digits; anything else is null."""
    return F.when(col.rlike(r"^[+-]?[0-9]+$"), col.try_cast(kind))


def decode_typed(df: DataFrame, value_col: str, schema: str, on_error: str = "quarantine") -> DataFrame:
    """Decode JSON text into typed columns of ``schema``; unknown members are ignored.

    ``on_error``: 'fail' stops the job on the first value that is not valid JSON;
    'quarantine' keeps every row and adds ``_corrupt`` (the raw text of values that
    failed, null otherwise); 'null' leaves failed rows with null fields. Empty and
    null values decode to all-null fields.
    """
    if on_error == "fail":
        parsed = F.from_json(F.nullif(F.col(value_col), F.lit("")), schema, {"mode": "FAILFAST"})
        return df.withColumn("_decoded", parsed).select("*", "_decoded.*").drop("_decoded")
    bad = F.col(value_col).isNotNull() & (F.col(value_col) != "") & F.try_parse_json(F.col(value_col)).isNull()
    out = (df.withColumn("_decoded", F.from_json(F.col(value_col), schema))
           .select("*", "_decoded.*").drop("_decoded"))
    if on_error == "quarantine":
        return out.withColumn("_corrupt", F.when(bad, F.col(value_col)))
    if on_error == "null":
        return out
    raise ValueError(f"unknown on_error {on_error!r}")


def without_null_members(js: Column, empty_too: bool = False) -> Column:
    """Compact JSON text without the members whose value is null, at every level.

    With ``empty_too``, members holding empty text or an empty object go as well.
    Escaped characters and the ends of strings are first marked with control
    characters, which JSON text never holds, so no text is taken for a member.
    """
    gone = "null|\x03\x04|\\{\\}" if empty_too else "null"
    member = f"\x03[^\x04]*\x04:(?:{gone})"
    text = F.replace(F.replace(js, F.lit("\\\\"), F.lit("\x01")), F.lit('\\"'), F.lit("\x02"))
    text = F.regexp_replace(text, '"([^"]*)"', "\x03$1\x04")
    text = F.regexp_replace(text, f",{member}(?=[,}}])", "")
    text = F.regexp_replace(text, f"\\{{{member}(?:,|(?=\\}}))", "{")
    text = F.translate(text, "\x03\x04", '""')
    text = F.replace(F.replace(text, F.lit("\x02"), F.lit('\\"')), F.lit("\x01"), F.lit("\\\\"))
    # Most values have nothing to leave out.
    present = 'null|""|\\{\\}' if empty_too else "null"
    return F.when(js.rlike(f'":(?:{present})'), text).otherwise(js)
