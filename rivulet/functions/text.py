"""Splitting text the way a JVM ``String.split`` does.

``"a  b".split(" ")`` on the JVM keeps leading and inner empty pieces, drops trailing
empty pieces, gives no piece at all for a non-empty string made only of the separator, and
gives one empty piece for the empty string.  Spark's ``split`` keeps every piece, so the
trailing separators are stripped first.  ``\\z`` anchors at the very end of the text
(``$`` would also match before a final line break).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def jvm_split(text: Column, sep: str) -> Column:
    """Pieces of ``text`` split on the literal ``sep``, with JVM trailing-piece rules."""
    quoted = re.escape(sep)
    stripped = F.regexp_replace(text, f"(?:{quoted})+\\z", "")
    return (
        F.when((text != F.lit("")) & (stripped == F.lit("")), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, quoted, -1))
    )


def tokens(line: Column) -> Column:
    """Word tokens of a text line: single-space split with JVM rules, case kept."""
    return jvm_split(line, " ")


def comma_fields(line: Column) -> Column:
    """Comma-separated fields of a raw line, trailing empty fields dropped, nothing trimmed."""
    return jvm_split(line, ",")


def whole_int(text: Column) -> Column:
    """``text`` trimmed of spaces as a 32-bit whole number, or null if it is not one."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(r"^[+-]?[0-9]+$"), trimmed.try_cast("int"))


ORDER_TIME = r"^[0-9]{4}([-/])[0-9]{2}\1[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?\z"


def order_day(text: Column) -> Column:
    """Day of a time written ``yyyy-MM-dd HH:mm``, with slashes or seconds too; null if it names no real time."""
    day = F.translate(F.substring(text, 1, 10), "/", "-")
    return F.when(text.rlike(ORDER_TIME), F.try_to_timestamp(day, F.lit("yyyy-MM-dd")).cast("date"))
