"""Text cleaning expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from retailflow.schema import NULL_TOKENS

# The characters Python's str.strip() removes: every code point for which
# str.isspace() is true (tab to carriage return, the information separators
# U+001C..U+001F, space, next line, no-break space, the Unicode space separators,
# line and paragraph separators).
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Any character that is neither a letter nor a plain space.
_NON_LETTER = r"([^\p{L} ])"
# Ends in a space, so that a word starts after it. Text that holds it keeps it: its own marks get one more.
_MARK = "\x00 "


def null_tokens_to_null(c: Column, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """Null when the whole cell is one of ``tokens`` (exact, case-sensitive), else the cell."""
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def strip_space(c: Column) -> Column:
    """Remove outer white space of any kind; an all-blank value becomes '' and null stays null.

    Spark's ``trim`` with an explicit character set: no regular expression.
    """
    return F.trim(c, F.lit(WHITE_SPACE))


def capitalize_words(c: Column) -> Column:
    """Upper-case the first letter of every run of letters in lower-case text; a run starts after any non-letter."""
    # initcap starts a word after a space only. That is already right for text of
    # letters and spaces; elsewhere a mark and a space are put after every other
    # non-letter first and taken away again afterwards.
    spaced = F.replace(F.initcap(F.regexp_replace(c, _NON_LETTER, "$1" + _MARK)), F.lit(_MARK), F.lit(""))
    return F.when(c.rlike(_NON_LETTER), spaced).otherwise(F.initcap(c))


def lower_whole_words(c: Column, words: Iterable[str] = ("And",)) -> Column:
    """Lower-case each whole word that is one of ``words``."""
    for word in words:
        lowered = F.regexp_replace(c, r"(?U)\b" + word + r"\b", word.lower())
        c = F.when(c.contains(word), lowered).otherwise(c)
    return c


def title_case(c: Column, lower_words: Iterable[str] = ("And",)) -> Column:
    """Upper-case the first letter of every run of letters and lower-case the rest.

    A run starts after any non-letter, so ``in-store`` becomes ``In-Store`` and
    ``3d tv`` becomes ``3D Tv`` (Spark's ``initcap`` only splits on spaces). Each
    whole word in ``lower_words`` is then lower-cased again, so
    ``MILK AND honey`` becomes ``Milk and Honey``.
    """
    return lower_whole_words(capitalize_words(F.lower(c)), lower_words)
