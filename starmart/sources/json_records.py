"""Typed loading of JSON text, one record per row, with a reason for every rejected record.

A record is accepted when its text is exactly one JSON object (nothing after it), has no key
twice, and every value bound for a typed column converts. Values are looked up by JSON path, so
keys match exactly (``userID`` never fills ``userId``); a missing key or JSON null gives NULL and
keys outside the path list are ignored. Numbers and quoted numbers both convert; ``''`` in a
numeric column is NULL. Strings keep case, blanks and Unicode as decoded.

Everything runs as built-in expressions: the text is parsed once into a ``VARIANT`` value and
every column is a ``variant_get`` of it. Numbers are put in quotes first, because a variant keeps
their value but not their digits: ``-90.50`` must fill a string column as it is written. The
structural check the variant parser lacks — text after the first object — is done by
:func:`is_one_object` on the text as it came.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds of values a field may hold; "whole" is a decimal(18,0) truncated toward zero.


@dataclass(frozen=True)
class JsonField:
    """Target column ``name`` filled from JSON path ``path`` (``$['key']``) as ``kind``:
    ``string``, ``int``, ``bigint``, ``double`` or ``whole``."""

    name: str
    path: str
    kind: str


# A number outside of strings: from the end of the last match on, whole strings and all that is
# neither a string nor a number are passed over without going back.
NUMBER = (r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)'
          r'(-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)')


def quoted_numbers(text: Column) -> Column:
    """JSON text with every number turned into a string of the same characters."""
    return F.regexp_replace(text, NUMBER, '$1"$2"')


def _typed(raw: Column, kind: str) -> Column:
    value = F.nullif(raw, F.lit(""))
    if kind in ("int", "bigint"):
        # Whole numbers in any notation: 7, 7.0, 0.7e1. The cast rounds, so digits after the point
        # are looked for in the text.
        exact = value.try_cast("decimal(38,10)")
        broken = value.rlike(r"^[^eE]*\.[0-9]*[1-9][0-9]*\s*$")
        return F.coalesce(value.try_cast(kind),
                          F.when((exact % 1 == 0) & ~broken, exact.try_cast(kind)))
    if kind == "whole":
        wide = value.try_cast("decimal(38,18)")
        return (wide - wide % F.lit(1)).try_cast("decimal(18,0)")
    return value.try_cast(kind)


def _as_written(value: Column, text: Column, field: JsonField) -> Column:
    """Lists and objects in a string column, taken from the text as it came, without quotes around
    their numbers."""
    nested = value.startswith("[") | value.startswith("{")
    return F.when(nested, F.variant_get(F.try_parse_json(text), field.path, "string")).otherwise(
        value)


def is_one_object(text: Column) -> Column:
    """Whether ``text`` is one JSON object with nothing after it: wrapped as the only element of
    an array, and as a value inside one, it must leave the array with a single element. Either
    wrapping alone lets some closing brackets pass."""
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    inside = F.json_array_length(F.concat(F.lit('[{"r":'), text, F.lit("}]"))) == 1
    return F.coalesce(alone & inside & text.rlike(r"^\s*\{"), F.lit(False))


def _repeats_key(text: Column) -> Column:
    keys = F.json_object_keys(text)
    return F.size(keys) > F.size(F.array_distinct(keys))


def parse_json_records(df: DataFrame, text_col: str, fields: Sequence[JsonField],
                       repeated_key_reason: str = "repeated_key") -> DataFrame:
    """Add one typed column per field plus ``reason`` and ``column_name``.

    ``reason`` is NULL for an accepted record, ``blank`` for empty or white-space-only text,
    ``not_json`` when the text is not exactly one JSON object, ``repeated_key_reason`` when a
    top-level key occurs twice (a key repeated deeper down is ``not_json``), and ``bad_value`` when a
    value does not convert; ``column_name`` names the first non-converting field in ``fields`` order.

    The work is staged in successive projections (parse, raw values, typed values, checks), so
    each JSON text is parsed once and each path extracted once per record.
    """
    text = F.col(text_col)
    parsed = df.select(
        *df.columns,
        F.try_parse_json(quoted_numbers(text)).alias("__v"),
        (text.isNull() | text.rlike(r"^\s*$")).alias("__blank"),
        is_one_object(text).alias("__object"))
    raw = parsed.select(
        *df.columns, "__v", "__blank", "__object",
        *[F.variant_get(F.col("__v"), f.path, "string").alias(f"__raw{i}")
          for i, f in enumerate(fields)])
    typed = raw.select(
        *df.columns, "__v", "__blank", "__object",
        *[F.col(f"__raw{i}") for i in range(len(fields))],
        *[(_as_written(F.col(f"__raw{i}"), text, f) if f.kind == "string"
           else _typed(F.col(f"__raw{i}"), f.kind)).alias(f.name) for i, f in enumerate(fields)])
    checks = []
    for i, f in enumerate(fields):
        if f.kind != "string":
            r = F.col(f"__raw{i}")
            checks.append((f.name, r.isNotNull() & (r != "") & F.col(f.name).isNull()))
    flagged = typed.select(
        *df.columns, "__v", "__blank", "__object", *[f.name for f in fields],
        *[flag.alias(f"__bad_{name}") for name, flag in checks])
    first_bad = F.lit(None).cast("string")
    for name, _ in reversed(checks):
        first_bad = F.when(F.col(f"__bad_{name}"), F.lit(name)).otherwise(first_bad)
    any_bad = F.lit(False)
    for name, _ in checks:
        any_bad = any_bad | F.col(f"__bad_{name}")
    reason = (F.when(F.col("__blank"), F.lit("blank"))
              .when(~F.col("__object"), F.lit("not_json"))
              .when(F.col("__v").isNull() & F.coalesce(_repeats_key(text), F.lit(False)),
                    F.lit(repeated_key_reason))
              .when(F.col("__v").isNull(), F.lit("not_json"))
              .when(any_bad, F.lit("bad_value")))
    # Handing the finished row through a generator keeps a later filter on ``reason`` from being
    # moved into the steps above, where it would parse every text once more.
    return flagged.select(F.inline(F.array(F.struct(
        *df.columns, *[f.name for f in fields], reason.alias("reason"),
        F.when(reason == "bad_value", first_bad).alias("column_name")))))
