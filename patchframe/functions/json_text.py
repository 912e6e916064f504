"""Strict checks of JSON texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_value(text: Column) -> Column:
    """The one JSON value that fills all of ``text``, as text (a JSON string decoded), else null.

    Spark's JSON functions ignore what follows the first value. Here the text
    becomes the first element of an array that ends with a known number, so
    anything but a single value breaks the array or changes its length.
    """
    items = F.from_json(F.concat(F.lit("["), text, F.lit(",0]")), "array<string>")
    return F.when((F.size(items) == 2) & (items[1] == "0"), items[0])


def is_object(text: Column) -> Column:
    """True when all of ``text`` is one JSON object; false otherwise, also for null."""
    return F.coalesce(F.regexp_like(text, F.lit(r"\A\s*\{")) & whole_value(text).isNotNull(), F.lit(False))
