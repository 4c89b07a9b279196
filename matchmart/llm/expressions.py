"""Column expressions shared by the operators that stay within Spark's own functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def word_text(text: Column) -> Column:
    """The text's words in lower case, each after one space, and a last space.

    Words are runs of ASCII letters, digits and characters beyond ASCII.  Null has none.
    """
    padded = F.concat(F.lit(" "), F.lower(F.coalesce(text, F.lit(""))), F.lit(" "))
    return F.regexp_replace(padded, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")
