"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ASCII white space, the only characters that separate words or pad lines.
BLANKS = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character kept."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower())
    )


def word_count(text: Column) -> Column:
    """Number of words in ``text`` as a long; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def bundled(docs: DataFrame, needed: Sequence[str], replaced: Sequence[str]) -> tuple[list[Column], list[Column]]:
    """Columns to work on, and those that give the columns of ``docs`` back from the result.

    All but the ``needed`` columns travel as one, ``other_columns``, so their
    names clash with none of an operator's own. Those that the operator
    ``replaced`` are left out, whatever their case.
    """
    names = [c for c in docs.columns if c.lower() not in replaced]
    others = [c for c in names if c not in needed]
    rest = F.struct(*[F.col(f"`{c}`") for c in others]) if others else F.lit(None)
    own = lambda c: F.col("other_columns")[c].alias(c) if c in others else F.col(c)
    return [*map(F.col, needed), rest.alias("other_columns")], [own(c) for c in names]


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once per row, however often ``use`` reads it inside lambdas."""
    return F.get(F.transform(F.array(value), use), F.lit(0))



STRIDE = 64


def before_each(values: Column, start: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """For each value of an array, ``start`` merged with all values before it, such as a running sum or maximum.

    ``merge`` must be associative. Values are first merged in runs of ``STRIDE``;
    collecting results one by one would copy the array for every value.
    """

    def fold(values: Column, low: Column, high: Column, start: Column) -> Column:
        at = F.when(low <= high, F.sequence(low, high)).otherwise(F.array().cast("array<int>"))
        return F.aggregate(at, start, lambda done, i: merge(done, F.get(values, i)))

    def heads(values: Column) -> Column:
        last = F.size(values) - 1
        runs = F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0)), F.lit(STRIDE)), lambda i: fold(values, i, F.least(i + STRIDE - 1, last), start))
        add = lambda done, run: F.struct(merge(done["now"], run).alias("now"), F.concat(done["out"], F.array(done["now"])).alias("out"))
        none = F.filter(F.array(start), lambda x: F.lit(False))
        return F.aggregate(runs, F.struct(start.alias("now"), none.alias("out")), add, lambda done: done["out"])

    def each(values: Column, heads: Column) -> Column:
        return F.transform(values, lambda _, i: fold(values, i - i % STRIDE, i - 1, F.get(heads, F.floor(i / STRIDE).cast("int"))))

    return once(values, lambda v: once(heads(v), lambda h: each(v, h)))
