"""Text normalisation used on codes, categories and free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lower_trim(c: str | Column) -> Column:
    """Category values such as channel, status or holder kind: trimmed, lower case."""
    return F.lower(F.trim(_col(c)))


def upper_trim(c: str | Column) -> Column:
    """Codes such as currency or country: trimmed, upper case."""
    return F.upper(F.trim(_col(c)))


def collapse_spaces(c: str | Column) -> Column:
    """Trim and turn every run of white space into a single space."""
    return F.regexp_replace(F.trim(_col(c)), r"\s+", " ")


def valid_currency(c: str | Column) -> Column:
    """True when the trimmed code is three letters A-Z in any case."""
    return F.trim(_col(c)).rlike("^[A-Za-z]{3}$")
