"""Quality rules whose cutoffs come with a guarantee.

Each rule rejects a document when a ratio of its text exceeds a cutoff. The
cutoffs are chosen on labelled documents, for short, medium and long texts by
themselves: from the mildest cutoff on, each must pass an exact binomial test
that it rejects at most a set share of good documents, and the last that passes
is used. The allowed error is divided by the number of rules and strata tested,
so that all guarantees hold together. Without enough labels a rule stays off.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.llm.batches import in_small_batches
from retailflow.llm.hashing import as_bytes, windows, word_hashes
from retailflow.sources.staging import stage

SIGNS = "#*$%&|<>"
BLANKS = b" \t\n\x0b\f\r"
STRATA = (200, 600)  # bounds on the number of words
MIN_WORDS = 50
CUTOFFS = (0.9, 0.7, 0.5, 0.4, 0.3, 0.2, 0.15, 0.1, 0.07, 0.05, 0.03)
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")


# What each rule measures: one count as a share of another.
RULES = {
    "symbols": ("n_symbols", "n_words"),
    "repeated lines": ("n_dup_lines", "n_lines"),
    "repeated words": ("n_repeat_words", "n_words"),
    "capitals": ("n_capitals", "word_chars"),
}


def ratio(rule: str) -> Column:
    part, whole = RULES[rule]
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def repeated_words(hashes: np.ndarray, width: int = 3) -> int:
    """Words that stand in a run of ``width`` words found twice or more in the text, the first one included."""
    if len(hashes) <= width:
        return 0
    keys = windows(hashes, width)
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    again = np.zeros(len(hashes) + width, dtype=np.int64)
    found = np.union1d(order[1:][same], order[:-1][same])
    again[found] += 1
    again[found + width] -= 1
    return int((np.cumsum(again) > 0).sum())


def measure(text: str | None) -> tuple[int, ...]:
    """The values named in ``COUNTS`` for one whole text; a null text is empty."""
    raw = as_bytes(text)
    hashes = word_hashes(raw)
    lines = [x for x in raw.split(b"\n") if x and not x.isspace()]
    codes = np.frombuffer(raw, dtype=np.uint8)
    per_byte = np.bincount(codes, minlength=256)
    chars = len(raw) - int(per_byte[0x80:0xC0].sum())
    return (
        len(hashes), chars - int(per_byte[list(BLANKS)].sum()), int(per_byte[list(SIGNS.encode())].sum()),
        len(lines) - len(set(lines)), repeated_words(hashes), len(lines), int(per_byte[65:91].sum()),
    )


def text_measures(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts of every text."""

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = pd.DataFrame([measure(t) for t in batch["text"]], columns=list(COUNTS), dtype="int64")
            out.insert(0, "doc_id", batch["doc_id"].astype("Int64").to_numpy())
            yield out.astype({"doc_id": "Int64"})

    schema = "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS)
    return in_small_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")).mapInPandas(measured, schema)


def binomial_tail(k: int, n: int, p: float) -> float:
    """Probability of at most ``k`` successes in ``n`` tries of chance ``p``."""
    if k >= n:
        return 1.0
    term = math.exp(math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(p) + (n - k) * math.log1p(-p))
    total = 0.0
    while k >= 0 and term > total * 1e-17:
        total += term
        term *= k / (n - k + 1) * (1 - p) / p
        k -= 1
    return min(1.0, total)


def stratum() -> Column:
    """0, 1 or 2 for short, medium and long texts."""
    return sum(((F.col("n_words") >= bound).cast("int") for bound in STRATA), F.lit(0))


def choose_cutoffs(measures: DataFrame, labels: DataFrame, risk: float = 0.02, error: float = 0.05) -> dict[tuple[int, str], float]:
    """Cutoffs by (stratum, rule): with a chance of ``1 - error`` the rules together reject at most ``risk`` of good documents.

    Good documents have quality 1 and are not toxic. All labelled documents
    count; only one row of sums per stratum comes to the driver.
    """
    good = labels.where("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id").distinct()
    held = measures.where(F.col("n_words") >= MIN_WORDS).join(good, "doc_id", "left_semi")
    over = [F.count_if(ratio(rule) > cutoff).alias(f"{rule}>{cutoff}") for rule in RULES for cutoff in CUTOFFS]
    chosen = {}
    tests = len(RULES) * (len(STRATA) + 1)
    for row in held.groupBy(stratum().alias("stratum")).agg(F.count(F.lit(1)).alias("n"), *over).collect():
        for rule in RULES:
            for cutoff in CUTOFFS:
                if binomial_tail(row[f"{rule}>{cutoff}"], row["n"], risk / len(RULES)) > error / tests:
                    break
                chosen[row["stratum"], rule] = cutoff
    return chosen


def apply_rules(docs: DataFrame, labels: DataFrame, risk: float = 0.02, error: float = 0.05) -> DataFrame:
    """``doc_id``, the counts, ``base_failed``, ``failed_rules`` and ``kept`` for every document.

    A document fails the base rules with fewer than 50 words or with more than
    half of its words in repeated runs. A null or empty text has no words and
    fails. Equal rows all come back; rows without id are judged like others.
    Labels without a document, or with nulls, are ignored. An empty table gives
    an empty result; other columns are ignored.
    """
    measures, _ = stage(text_measures(docs), "text-measures")
    cutoffs = choose_cutoffs(measures, labels, risk, error)
    failed = [
        F.when((stratum() == band) & (ratio(rule) > cutoff), F.lit(rule)) for (band, rule), cutoff in sorted(cutoffs.items())
    ]
    base = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)
    judged = measures.withColumn("base_failed", base)
    judged = judged.withColumn("failed_rules", F.array_compact(F.array(*failed)) if failed else F.array().cast("array<string>"))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
