"""Document fingerprints from terms of middling rarity.

Very common terms say little about a document and very rare ones are often
typing errors or numbers, so only terms within a band of document frequency
count: the lexicon. A document's distinct lexicon terms are sorted and hashed,
not once but for several random subsets of the lexicon. An edit changes the
hashes of the subsets that hold a changed term and leaves the others alone, so
the share of equal hashes tells how much two documents have in common.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.llm.text import once

# Random subsets by how much of the lexicon each holds: (one in so many terms, number of subsets).
# Long documents need small subsets and short ones need large subsets.
SUBSETS = ((8, 8), (64, 24), (512, 24))
FEW_TERMS = 4  # a document with fewer lexicon terms is known by all of its terms
EMPTY = "-"


def terms(text: Column) -> Column:
    """Hashes of the distinct terms (runs of letters and digits, lower-cased) of ``text``; none for a null."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", -1)
    return F.array_remove(F.array_distinct(F.transform(words, lambda w: F.xxhash64(w))), F.xxhash64(F.lit("")))


def lexicon(docs: DataFrame, low: float = 0.01, high: float = 0.2) -> Column:
    """The terms found in a share of ``low`` to ``high`` of all documents, as one constant array.

    Each document adds its distinct terms once, so at most (mean distinct terms
    per document) / ``low`` terms can reach the band, whatever the number of documents.
    """
    counted = docs.select(F.explode(terms(F.col("text"))).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("docs"))
    total = docs.agg(F.count(F.lit(1))).scalar()
    band = counted.where((F.col("docs") >= total * low) & (F.col("docs") <= total * high))
    return F.lit(np.array(sorted(row.term for row in band.select("term").collect()), dtype=np.int64))


def fingerprint(text: Column, lexicon: Column) -> Column:
    """The fingerprint of ``text``: one hash per subset, ``-`` where the document has no term of it.

    Equal texts have equal fingerprints. A text with hardly any lexicon term
    is hashed by all of its terms; one without terms (null, empty, only signs)
    has only empty places and is like no other.
    """

    def mark(subset: Column) -> Column:
        return F.when(F.size(subset) == 0, EMPTY).otherwise(F.lower(F.substring(F.hex(F.xxhash64(subset)), -8, 8)))

    def subsets(own: Column, shift: int, every: int, count: int) -> Column:
        """Marks of ``count`` disjoint subsets; the term's hash bits from ``shift`` on choose its subset."""
        drawn = lambda j: F.filter(own, lambda t: F.shiftright(t, shift).bitwiseAND(F.lit(every - 1)) == j)
        return F.transform(F.sequence(F.lit(0), F.lit(count - 1)), lambda j: once(drawn(j), mark))

    def hashes(own: Column) -> Column:
        return F.array_join(F.concat(*[subsets(own, 9 * k, *size) for k, size in enumerate(SUBSETS)]), " ")

    def chosen(every: Column) -> Column:
        return once(F.array_intersect(every, lexicon), lambda own: F.array_sort(F.when(F.size(own) < FEW_TERMS, every).otherwise(own)))

    return once(terms(text), lambda every: once(chosen(every), hashes))


def likeness(one: Column, other: Column) -> Column:
    """How alike two fingerprints are, 0 to 1: the share of equal hashes among the subsets that either document meets.

    Subsets of each size are judged by themselves and the highest share counts,
    from sizes with at least ``FEW_TERMS`` subsets met if there are any.
    """
    pairs = F.zip_with(F.split(one, " "), F.split(other, " "), lambda a, b: F.when((a != EMPTY) | (b != EMPTY), (a == b).cast("int")))

    def best(flags: Column) -> Column:
        shares, at = [], 1
        for _, count in SUBSETS:
            met = F.filter(F.slice(flags, at, count), lambda x: x.isNotNull())
            equal = F.size(F.filter(met, lambda x: x == 1))
            shares.append(F.when(F.size(met) >= FEW_TERMS, equal / F.size(met)))
            at += count
        met = F.filter(flags, lambda x: x.isNotNull())
        every = F.size(F.filter(met, lambda x: x == 1)) / F.greatest(F.size(met), F.lit(1))
        return F.coalesce(F.greatest(*shares), every)

    return once(pairs, best).cast("double")
