"""A quality classifier that weighs a document's own text with what its site is like.

A linear model over words and text shape gives each document's evidence of
being bad (of low quality or toxic). Sites and their sections add a prior: the
share of bad documents found there. Few documents say little about a site, so
its share is shrunk towards that of all documents, and a section's towards its
site's, by as much as the spread between sites calls for.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.llm.batches import in_small_batches
from retailflow.llm.hashing import as_bytes, word_hashes
from retailflow.llm.quality_rules import measure
from retailflow.sources.staging import stage

TRAIN_ROWS = 12_000  # most labelled documents that the model is fitted on
SLOTS = 2**18  # word features before selection
WORDS = 2_000  # word features that the model keeps
EDGE = b".,;:!?\"'()"


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Slots of the distinct words of a text, and its shape: ratios of signs, repeats, capitals and lengths."""
    raw = as_bytes(text)
    for sign in EDGE:
        raw = raw.replace(bytes([sign]), b" ")
    slots = np.unique(word_hashes(raw.lower()) % np.uint64(SLOTS)).astype(np.int64)
    words, chars, signs, lines_again, words_again, lines, capitals = measure(text)
    n = max(1, words)
    shape = [min(1.0, signs / n), lines_again / max(1, lines), words_again / n, capitals / max(1, chars), min(20, chars / n) / 20, np.log1p(words) / 10]
    return slots, np.array(shape)


class TextModel:
    """Logistic regression on the words that tell most and on the text's shape."""

    def __init__(self, rows: Sequence[tuple[np.ndarray, np.ndarray]], bad: np.ndarray, steps: int = 300):
        bad = np.asarray(bad, dtype=float)
        seen, with_bad = np.zeros(SLOTS), np.zeros(SLOTS)
        for (slots, _), is_bad in zip(rows, bad):
            seen[slots] += 1
            with_bad[slots] += is_bad
        share = bad.mean()
        telling = np.abs(with_bad - seen * share) / np.sqrt(seen * share * (1 - share) + 1)
        self.place = np.full(SLOTS, -1)
        self.place[np.argsort(-telling, kind="stable")[:WORDS]] = np.arange(WORDS)
        columns = [place[place >= 0] for place in (self.place[slots] for slots, _ in rows)]
        owner = np.repeat(np.arange(len(rows)), [len(c) for c in columns])
        column = np.concatenate(columns).astype(np.int64)
        shape = np.array([s for _, s in rows])
        self.centre, self.scale = shape.mean(axis=0), shape.std(axis=0) + 1e-6
        shape = (shape - self.centre) / self.scale
        self.words, self.shape, self.bias = np.zeros(WORDS), np.zeros(shape.shape[1]), 0.0
        moved = [np.full(WORDS, 1e-6), np.full(shape.shape[1], 1e-6), 1e-6]
        for _ in range(steps):
            score = np.bincount(owner, weights=self.words[column], minlength=len(rows)) + shape @ self.shape + self.bias
            off = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - bad) / len(rows)
            slopes = [np.bincount(column, weights=off[owner], minlength=WORDS) + 1e-5 * self.words, shape.T @ off + 1e-5 * self.shape, off.sum()]
            moved = [m + g * g for m, g in zip(moved, slopes)]
            step = [0.3 * g / np.sqrt(m) for m, g in zip(moved, slopes)]
            self.words, self.shape, self.bias = self.words - step[0], self.shape - step[1], self.bias - step[2]

    def score(self, slots: np.ndarray, shape: np.ndarray) -> float:
        """Log odds of being bad."""
        place = self.place[slots]
        return float(self.words[place[place >= 0]].sum() + (shape - self.centre) / self.scale @ self.shape + self.bias)


def fit(docs: DataFrame, labels: DataFrame, target: Column, rows: int = TRAIN_ROWS) -> TextModel | None:
    """A model of ``target`` fitted on at most ``rows`` labelled documents, drawn by a hash; None without both kinds.

    Features are made on the executors, so only word slots come to the driver.
    """
    marked = labels.where(target.isNotNull()).groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max(target.cast("int")).alias("bad"))
    drawn = marked.join(docs.select("doc_id").distinct(), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)

    def made(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            both = [features(t) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "bad": batch["bad"], "slots": [a.astype(np.int32) for a, _ in both], "shape": [b for _, b in both]})

    rows_in = docs.select("doc_id", "text").join(drawn, "doc_id")
    table = in_small_batches(rows_in).mapInPandas(made, "doc_id long, bad int, slots array<int>, shape array<double>").toPandas().sort_values("doc_id", kind="stable")
    if table["bad"].nunique() < 2:
        return None
    return TextModel([(np.asarray(s, dtype=np.int32), np.asarray(x)) for s, x in zip(table["slots"], table["shape"])], table["bad"].to_numpy())


def evidence(docs: DataFrame, models: Sequence[TextModel], extra: Sequence[str]) -> DataFrame:
    """``doc_id``, the columns ``extra`` and ``p_text``: the chance that any of the models' faults holds for the text."""

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = batch[["doc_id", *extra]].copy()
            good = np.ones(len(batch))
            rows = [features(t) for t in batch["text"]]
            for model in models:
                good *= 1 / (1 + np.exp(np.clip([model.score(*row) for row in rows], -30, 30)))
            out["p_text"] = 1 - good
            yield out

    kinds = dict(docs.dtypes)
    schema = ", ".join(f"`{c}` {kinds[c]}" for c in ("doc_id", *extra)) + ", p_text double"
    return in_small_batches(docs.select("doc_id", *extra, "text")).mapInPandas(scored, schema)


def shrunk_shares(rows: DataFrame, keys: Sequence[str], above: str, out: str) -> DataFrame:
    """Join to each row ``out``: the share of bad documents at its key, shrunk towards the column ``above``.

    The row itself is left out of its key's share. The weight of the prior
    follows from the variance between keys beyond what chance alone gives.
    """
    stats = rows.groupBy(*keys).agg(F.sum("p_text").alias("_bad"), F.count(F.lit(1)).alias("_n"), F.avg(above).alias("_mean"))
    spread = stats.where("_n > 1").agg(
        F.avg(F.col("_mean") * (1 - F.col("_mean"))).alias("within"),
        F.avg(F.pow(F.col("_bad") / F.col("_n") - F.col("_mean"), 2) - F.col("_mean") * (1 - F.col("_mean")) / F.col("_n")).alias("between"),
    ).first()
    weight = 1000.0
    if spread["within"] and spread["between"] and spread["between"] > 0:
        weight = min(1000.0, max(1.0, spread["within"] / spread["between"] - 1))
    named = stats.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], "_bad", "_n")
    match = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)]
    share = (F.col("_bad") - F.col("p_text") + F.col(above) * weight) / (F.col("_n") - 1 + weight)
    return rows.join(named, match, "left").withColumn(out, F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), share))).select(*rows.columns, out)


def judge(docs: DataFrame, labels: DataFrame, site: str = "source", section: str = "lang", threshold: float = 0.5) -> DataFrame:
    """``doc_id``, ``p_text``, ``p_site``, ``p_bad`` and ``kept`` for every document.

    ``kept`` is false where the chance of being bad, after site and section had
    their say, exceeds ``threshold``. Without labels of both kinds there is
    nothing to learn and everything is kept. Null sites and sections are sites
    and sections of their own; a null text is empty. Equal rows all come back.
    An empty table gives an empty result; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(site).alias("site"), F.col(section).alias("section"), "text")
    models = [fit(docs, labels, F.col("quality") == 0), fit(docs, labels, F.col("toxic") == 1)]
    scored, _ = stage(evidence(docs, [m for m in models if m], ["site", "section"]), "text-evidence")
    overall = scored.agg(F.avg("p_text")).first()[0] or 0.0
    overall = min(1 - 1e-6, max(1e-6, overall))
    rows = shrunk_shares(scored.withColumn("p_all", F.lit(overall)), ["site"], "p_all", "p_host")
    rows = shrunk_shares(rows, ["site", "section"], "p_host", "p_site")
    odds = lambda p: F.ln(p) - F.ln(1 - p)
    own = F.greatest(F.lit(1e-9), F.least(F.lit(1 - 1e-9), F.col("p_text")))
    bad = 1 / (1 + F.exp(-(odds(own) - odds(F.col("p_all")) + odds(F.col("p_site")))))
    return rows.select("doc_id", "p_text", "p_site", bad.alias("p_bad")).withColumn("kept", F.col("p_bad") <= threshold)
