"""Whitespace handling that matches Python's ``str.strip`` and ``str.split``.

Spark's ``trim`` removes only spaces.  Python treats every Unicode White_Space character
plus the separators U+001C..U+001F as whitespace, which the Java class below reproduces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's whitespace set as a Java regex class: Unicode White_Space plus \x1c-\x1f.
PY_WS = r"[\s\x1c-\x1f]"
_STRIP = r"(?U)\A" + PY_WS + r"+|" + PY_WS + r"+\z"
PY_WS_RUN = r"(?U)" + PY_WS + r"+"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove leading and trailing Python whitespace; null stays null."""
    return F.regexp_replace(col(c), _STRIP, "")


def collapse_ws(c) -> Column:
    """Replace each run of whitespace with one space and strip the ends."""
    return strip(F.regexp_replace(col(c), PY_WS_RUN, " "))


def py_split(c) -> Column:
    """Split on runs of whitespace and drop empty pieces, like ``str.split()``."""
    return F.filter(F.split(col(c), PY_WS_RUN), lambda t: t != "")


def is_blank(c) -> Column:
    """True when the text is null or only whitespace."""
    return F.coalesce(F.length(strip(c)) == 0, F.lit(True))


def char_length(c) -> Column:
    """Length in code points."""
    return F.length(col(c))


def utc_day(ts) -> Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    micros = F.unix_micros(col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def let(value, fn) -> Column:
    """Evaluate ``value`` once and pass it to ``fn`` as a lambda variable.

    A column referenced inside a higher-order function's lambda is evaluated again on
    every call; binding it through a one-element ``transform`` evaluates it once per row.
    """
    return F.element_at(F.transform(F.array(col(value)), fn), 1)
