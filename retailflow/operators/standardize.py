"""Column-wise normalisation of raw export rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.functions import (
    capitalize_words,
    finite,
    label_flag,
    lower_whole_words,
    parse_date,
    plain_number,
    strip_space,
)
from retailflow.schema import CASED_COLUMNS, DATA_COLUMNS, NUMBER_COLUMNS, ORDER_COLUMN, TEXT_COLUMNS


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Strip and lower-case column names and turn each space into ``_``; two equal names are an error."""
    names = [c.strip().lower().replace(" ", "_") for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"column names collide after normalising: {names}")
    return df.toDF(*names)


def standardize_fields(
    df: DataFrame,
    date_formats: Sequence[str] = ("yyyy-M-d",),
    raw_discount: bool = False,
) -> DataFrame:
    """Trimmed, consistently cased text, parsed dates and numbers and a labelled discount flag.

    Narrow projections only: no shuffle. With ``raw_discount`` the flag keeps its
    raw text (null stays null) so that missing flags can still be counted.

    Each step is a projection of its own. Most steps use their input several
    times; within one expression Spark would work it out anew each time.
    """
    steps: dict[str, list[Callable[[Column], Column]]] = {c: [strip_space] for c in (*TEXT_COLUMNS, *NUMBER_COLUMNS)}
    for c in CASED_COLUMNS:  # as title_case does
        steps[c] = [lambda text: F.lower(strip_space(text)), capitalize_words, lower_whole_words]
    for c in NUMBER_COLUMNS:  # as parse_number does
        steps[c] += [plain_number, finite]
    steps["transaction_date"] = [lambda text: parse_date(text, date_formats)]
    if not raw_discount:
        steps["discount_applied"] = [label_flag]
    extra = [c for c in df.columns if c not in (ORDER_COLUMN, *DATA_COLUMNS)]
    out = df.select(ORDER_COLUMN, *DATA_COLUMNS, *extra)
    for step in range(max(map(len, steps.values()))):
        out = out.withColumns({c: todo[step](F.col(c)) for c, todo in steps.items() if step < len(todo)})
    return out


def drop_incomplete(df: DataFrame, cols: Sequence[str] = ("price_per_unit", "quantity", "total_spent")) -> DataFrame:
    """Rows with every one of ``cols`` present; a row missing any of them cannot give revenue."""
    return df.dropna(how="any", subset=list(cols))


def add_calendar(df: DataFrame, date_col: str = "transaction_date") -> DataFrame:
    """Add ``year``, ``month`` and ``year_month`` (``yyyy-MM``) from a date column."""
    d = F.col(date_col)
    return df.withColumns({"year": F.year(d), "month": F.month(d), "year_month": F.date_format(d, "yyyy-MM")})
