"""Parsing of dates, numbers and flags written as text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from retailflow.functions.text import strip_space

# The characters a plain decimal number may use: digits, sign, point, exponent.
_NUMBER_CHARS = "0123456789+-.eE"


def parse_date(c: Column, formats: Sequence[str] = ("yyyy-M-d",)) -> Column:
    """The date written in the first format that reads the whole cell, else null.

    Parsing is strict, so impossible dates such as 2024-02-30 give null.
    """
    parsed = [F.try_to_date(c, fmt) for fmt in formats]
    return parsed[0] if len(parsed) == 1 else F.coalesce(*parsed)


def plain_number(c: Column) -> Column:
    """The value of text made only of the characters of a plain number, else null; can be infinite.

    The cast rejects any other arrangement of these characters.
    """
    return F.when(F.translate(c, _NUMBER_CHARS, "") == "", c.try_cast("double"))


def finite(c: Column) -> Column:
    """Null for an infinite value: an exponent can overflow, and that is not a usable amount."""
    return F.when(F.abs(c) < F.lit(float("inf")), c)


def parse_number(c: Column) -> Column:
    """The value of a plain decimal number with optional outer white space, else null.

    A plain number has an optional sign, digits with an optional fraction (or a
    bare fraction) and an optional exponent. So thousands separators, currency
    marks, units, suffixes such as '5d', 'nan' and 'inf' give null.
    """
    return finite(plain_number(strip_space(c)))


def label_flag(c: Column, yes: str = "Yes", no: str = "No", unknown: str = "Unknown") -> Column:
    """``true`` in any case gives ``yes``, ``false`` gives ``no``, anything else (null too) ``unknown``."""
    low = F.lower(c)
    return F.when(low == "true", F.lit(yes)).when(low == "false", F.lit(no)).otherwise(F.lit(unknown))
