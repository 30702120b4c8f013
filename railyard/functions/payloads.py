"""JSON payload helpers: validity checks and array pairing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_complete_json(body: Column) -> Column:
    """True when the whole text is one JSON value and nothing else; false for null.

    The JSON reader ignores what follows a value. So the text is read as the first
    item of a list and as a field of an object, each with a known part after it:
    text that ends the list early breaks the object, and the other way round.
    """
    in_list = F.from_json(F.concat(F.lit("["), body, F.lit(",1]")), "array<string>", _STRICT)
    in_object = F.from_json(F.concat(F.lit('{"value":'), body, F.lit(',"end":1}')), "value string, end int", _STRICT)
    return F.coalesce((F.size(in_list) == 2) & (in_object["end"] == 1), F.lit(False))


def is_complete_json_array(body: Column) -> Column:
    """True when the whole text is one JSON array."""
    return F.coalesce(body.rlike(r"^\s*\["), F.lit(False)) & is_complete_json(body)


def is_complete_json_object(body: Column) -> Column:
    """True when the whole text is one JSON object."""
    return F.coalesce(body.rlike(r"^\s*\{"), F.lit(False)) & is_complete_json(body)


def array_items(body: Column) -> Column:
    """The items of a JSON array, each as JSON text, so that one odd item spoils no other."""
    return F.from_json(body, "array<string>", _STRICT)


def zip_shortest(left: Column, right: Column) -> Column:
    """Pair two arrays element by element, cut to the shorter one."""
    n = F.least(F.size(left), F.size(right))
    return F.slice(F.arrays_zip(left, right), 1, n)
