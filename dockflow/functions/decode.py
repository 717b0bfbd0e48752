"""Decoding of binary message payloads into typed columns.

Every helper returns a Column built from built-in Spark expressions, so it runs
inside whole-stage code generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole-number text: ASCII digits with an optional leading minus.
INTEGER_TEXT = r"\A-?[0-9]+\z"
# Added behind a text before it is parsed.  It is found as the second element of a list
# only if the text before it is one whole JSON value.
END_FIELD = "end of text"
END_OBJECT = f', {{"{END_FIELD}": 1}}]'


def utf8_text(col: Column | str) -> Column:
    """Binary payload to text, read as UTF-8; null stays null."""
    return F.col(col).cast("string") if isinstance(col, str) else col.cast("string")


def _only_if(value: Column, holds) -> Column:
    """``value`` if ``holds(value)`` is true, or null; ``value`` is computed once."""
    return F.get(F.filter(F.array(value), holds), F.lit(0))


def json_value(text: Column) -> Column:
    """Parse a text that is one JSON value and nothing else to VARIANT; anything else gives null.

    Spark's JSON readers stop after the first value.  The text is therefore parsed as the
    first element of a list whose second and last element must follow it.
    """
    whole = _only_if(F.try_parse_json(F.concat(F.lit("["), text, F.lit(END_OBJECT))), lambda v: (
        F.try_variant_get(v, f"$[1]['{END_FIELD}']", "int").isNotNull() & F.try_variant_get(v, "$[2]", "variant").isNull()))
    return F.try_variant_get(whole, "$[0]", "variant")


def json_object_fields(text: Column, fields: list[str]) -> Column:
    """Parse a JSON object into a struct of string fields taken by exact name.

    Every field is declared as text, so a quoted ``"7"`` and a bare ``7`` both
    arrive as the text ``7`` and the caller decides how to convert.  A null,
    non-JSON or non-object document yields null in every field; a missing field
    yields null.  Field names are matched case-sensitively.  As in ``json_value``, nothing
    may follow the object, and the text is read once.
    """
    ddl = ", ".join(f"`{name}` STRING" for name in [*fields, END_FIELD])
    listed = F.from_json(F.concat(F.lit("["), text, F.lit(END_OBJECT)), f"array<struct<{ddl}>>", {"allowSingleQuotes": "false"})
    return F.get(_only_if(listed, lambda a: (F.size(a) == 2) & F.get(a, F.lit(1))[END_FIELD].isNotNull()), F.lit(0))


def strict_int(text: Column) -> Column:
    """Whole-number text within the 32-bit range to INT, anything else to null.

    ``"7"`` gives 7; ``"7.9"``, ``"x"``, ``""`` and overflowing values give null.
    """
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def parse_local_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` exactly, reading the wall clock as UTC.

    The zone is fixed in the pattern, so the result does not depend on the
    session time zone.  Any other layout, or an impossible date, gives null.
    """
    return F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))
