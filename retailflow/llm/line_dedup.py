"""Dropping lines that many documents share.

Line keys arrive in batches of documents and are kept as runs: tables of
(key, number of documents), sorted by key. A new batch first leaves out every
key that the runs already know to be common, then adds its own counts as a run
of the lowest level. When a level holds enough runs they are merged into one
run of the next level, so the number of runs stays small however many batches
have come.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.llm.text import BLANKS, bundled, lower_ascii
from retailflow.sources.staging import stage, unstage

KEY = ["_k1", "_k2"]  # two hashes of a line
ROW = ["_row", "_row2"]  # two hashes of a document's id and text


class LineRuns:
    """Levelled runs of line counts under the shared checkpoint folder."""

    def __init__(self, min_docs: int, fanout: int = 2):
        self.min_docs, self.fanout = min_docs, fanout
        self.levels: list[list[tuple[DataFrame, str]]] = []

    def _all(self) -> list[DataFrame]:
        return [run for level in self.levels for run, _ in level]

    def add_batch(self, keys: DataFrame) -> None:
        """Count the keys of new documents (one row per document and key) and add them as a run."""
        counts = keys.groupBy(*KEY).agg(F.count(F.lit(1)).alias("docs"))
        if self._all():
            common = reduce(DataFrame.unionByName, self._all()).where(F.col("docs") >= self.min_docs)
            counts = counts.join(common, KEY, "left_anti")
        self._add(counts, 0)

    def _add(self, counts: DataFrame, level: int) -> None:
        if len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(stage(counts.sortWithinPartitions(*KEY), "line-run"))
        if len(self.levels[level]) == self.fanout:
            merged, self.levels[level] = self.levels[level], []
            self._add(_merge([run for run, _ in merged]), level + 1)
            for run in merged:
                unstage(*run)

    def common(self) -> DataFrame:
        """Keys found in at least ``min_docs`` documents over all batches."""
        return _merge(self._all()).where(F.col("docs") >= self.min_docs).select(*KEY)


def _merge(runs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, runs).groupBy(*KEY).agg(F.sum("docs").alias("docs"))


def line_keys(text: Column) -> Column:
    """Array with the key of every line: the line without outer white space, A-Z lower-cased."""
    return F.transform(F.split(lower_ascii(F.coalesce(text, F.lit(""))), "\n", -1), lambda x: F.btrim(x, F.lit(BLANKS)))


def drop_common_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, batches: int = 4) -> DataFrame:
    """Replace ``text`` by the text without common lines, and add ``n_lines`` and ``n_dropped``.

    A line whose key has at least ``min_chars`` characters and is found in at
    least ``min_docs`` documents is dropped wherever it stands; the others stay
    in order. Keys are compared by two independent 64-bit hashes. Batches are
    parts of the documents, each a fixed share of them, so their number does
    not grow with the input.

    A null or empty text is one empty line and comes back as an empty text.
    Rows with the same id and text count as one document
    and all come back. An empty table gives an empty result;
    other columns are carried along.
    """
    own, back = bundled(docs, ("doc_id", "text"), ("n_lines", "n_dropped"))
    docs = docs.select(*own)
    row = [F.xxhash64("doc_id", "text").alias("_row"), F.xxhash64(F.lit(1), "text", "doc_id").alias("_row2")]
    lines = docs.select(*row, F.posexplode(line_keys(F.col("text"))).alias("_pos", "_line"))
    lines = lines.where(F.length("_line") >= max(1, min_chars)).select(
        "_row", "_row2", "_pos", F.xxhash64("_line").alias("_k1"), F.xxhash64(F.lit(1), "_line").alias("_k2"),
        F.pmod("_row2", F.lit(batches)).cast("int").alias("_batch"),
    )
    staged = stage(lines, "line-keys")
    runs = LineRuns(min_docs)
    for batch in range(batches):
        part = staged[0].where(F.col("_batch") == batch)
        runs.add_batch(part.select(*ROW, *KEY).distinct())
    dropped = staged[0].join(runs.common(), KEY, "left_semi")
    dropped = dropped.groupBy(*ROW).agg(F.array_sort(F.collect_set("_pos")).alias("_drop"))

    # A string with 1 for each dropped line and 0 for the lines before it, in one pass over the positions.
    gap = lambda p, i: p - F.when(i > 0, F.get("_drop", i - 1)).otherwise(-1) - 1
    marks = F.array_join(F.transform("_drop", lambda p, i: F.concat(F.repeat(F.lit("0"), gap(p, i)), F.lit("1"))), "")
    dropped = dropped.select(*ROW, F.size("_drop").alias("_n"), marks.alias("_marks"))

    text = F.coalesce(F.col("text"), F.lit(""))
    kept = F.zip_with(F.split(text, "\n", -1), F.split("_marks", ""), lambda x, m: F.when(F.coalesce(m, F.lit("0")) != "1", x))
    kept = F.when(F.col("_n").isNull(), text).otherwise(F.array_join(kept, "\n"))
    out = docs.select("*", *row).join(dropped, ROW, "left")
    return out.select(
        "doc_id", kept.alias("text"), "other_columns",
        (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).cast("long").alias("n_lines"),
        F.coalesce("_n", F.lit(0)).cast("long").alias("n_dropped"),
    ).select(*back, "n_lines", "n_dropped")

