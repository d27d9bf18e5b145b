"""Parsing of raw text fields: tab fields, strict dates, decimal numbers.

None of these raise on bad input (Spark's ANSI mode stays on); a value that
cannot be read becomes null. Regular expressions end in ``\\z`` rather than
``$`` because Java's ``$`` also matches before a trailing line terminator,
and raw lines may end in a carriage return.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def extract_field(line: ColumnOrName, index: int = 1, sep: str = "\t") -> Column:
    """Field ``index`` (0-based) of a separated line, or null when the line is shorter.

    The split is bounded to ``index + 2`` parts, so long trailing fields
    (URLs) are not cut into pieces that are thrown away.
    """
    parts = F.split(_col(line), re.escape(sep), index + 2)
    return F.get(parts, index)


def event_id(line: ColumnOrName, sep: str = "\t") -> Column:
    """Text before the first separator, or the whole line when there is none."""
    return F.substring_index(_col(line), sep, 1)


def parse_yyyymmdd(text: ColumnOrName) -> Column:
    """Strict 8-digit ``yyyyMMdd`` calendar date; null for anything else."""
    t = _col(text)
    return F.when(t.rlike(r"^[0-9]{8}\z"), F.try_to_date(t, "yyyyMMdd"))


def parse_iso_date(text: ColumnOrName) -> Column:
    """Strict ``yyyy-MM-dd`` calendar date; null for anything else."""
    t = _col(text)
    return F.when(
        t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(t, "yyyy-MM-dd")
    )


def strip_blanks(text: ColumnOrName) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(text), r"^\s+|\s+\z", "")


def is_decimal_text(text: ColumnOrName) -> Column:
    """True for a finite plain decimal: optional sign, digits, optional fraction."""
    return _col(text).rlike(r"^[+-]?[0-9]+(\.[0-9]+)?\z")
