"""Ranked lexical search: the best documents for each of many queries, by MaxScore with pair bounds.

A document's score for a query is the sum of its terms' impacts. MaxScore skips
documents that cannot reach a query's current tenth-best score: it knows the
largest impact of each term, and documents that only hold terms whose maxima
together stay below that score are never looked at. Summed maxima are loose,
because hardly any document has the best impact of several terms at once. So
the terms of each query are paired and the pairs' intersection lists are
computed first. Each gives the largest joint impact of its two terms, which
takes the place of the two single maxima. The documents in a query's lists also
have a known least score, and the k-th best of these is the score to beat from
the start.

Documents are read in blocks inside tasks. What goes to every task is one
number per term and pair of the queries at hand, whatever the number of documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailflow.llm.batches import in_small_batches
from retailflow.llm.hashing import as_bytes
from retailflow.sources.staging import stage

TERMS_AT_ONCE = 200_000  # terms of the queries that one pass over the documents answers
NO_ID = -(2**63)  # stands for a null document id inside tasks
# Letters, digits and all characters beyond ASCII make terms; A-Z become a-z, other ASCII becomes a blank.
_FOLD = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()


def terms_of(text: str | None) -> list[bytes]:
    """The terms of ``text`` in order, as UTF-8; a null text has none."""
    return as_bytes(text).translate(_FOLD).split()


def count_terms(docs: DataFrame, terms: Sequence[bytes]) -> DataFrame:
    """(doc_id, n_terms, terms, counts) per document: all its terms counted, and those in ``terms`` by their number."""
    numbers = {term: k for k, term in enumerate(terms)}

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes, found, counts = [], [], []
            for text in batch["text"]:
                own = terms_of(text)
                known = np.fromiter(map(numbers.get, own, repeat(-1)), dtype=np.int32, count=len(own))
                term, count = np.unique(known[known >= 0], return_counts=True)
                sizes.append(len(own))
                found.append(term)
                counts.append(count.astype(np.int32))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_terms": sizes, "terms": found, "counts": counts})

    ids = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id")
    return in_small_batches(docs.select(ids, "text")).mapInPandas(
        counted, "doc_id long, n_terms long, terms array<int>, counts array<int>"
    )


@dataclass
class Collection:
    """What scores need to know about all documents: how many have terms, how many terms, and each term's weight."""

    documents: int
    terms: int
    weights: np.ndarray

    @classmethod
    def measure(cls, counted: DataFrame, n_terms: int) -> Collection:
        whole = counted.agg(F.count_if(F.col("n_terms") > 0).alias("n"), F.coalesce(F.sum("n_terms"), F.lit(0)).alias("l")).first()
        holders = np.zeros(n_terms)
        # One row per term of the queries.
        for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holders[term] = n
        weights = [math.floor(1000 * math.log((2 * whole.n + 2) / (2 * n + 1))) if n else 0 for n in holders.tolist()]
        return cls(whole.n, whole.l, np.array(weights, dtype=np.int64))

    def impacts(self, terms: np.ndarray, counts: np.ndarray, n_terms: np.ndarray) -> np.ndarray:
        """What each term adds to its document's score, given how often it occurs and the document's length."""
        length = 10 + 90 * n_terms * self.documents // max(self.terms, 1)
        return self.weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * length))


class Block:
    """Some documents, turned into one list of (document, impact) per term."""

    def __init__(self, batch: pd.DataFrame, collection: Collection):
        self.ids = batch["doc_id"].to_numpy()
        sizes = batch["terms"].map(len).to_numpy()
        terms = np.concatenate(batch["terms"].to_numpy()) if sizes.sum() else np.zeros(0, dtype=np.int32)
        counts = np.concatenate(batch["counts"].to_numpy()).astype(np.int64) if sizes.sum() else np.zeros(0, dtype=np.int64)
        impacts = collection.impacts(terms, counts, np.repeat(batch["n_terms"].to_numpy(), sizes))
        order = np.argsort(terms, kind="stable")
        self.rows, self.impacts = np.repeat(np.arange(len(sizes)), sizes)[order], impacts[order]
        self.starts = np.searchsorted(terms[order], np.arange(len(collection.weights) + 1)).tolist()

    def list_of(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        part = slice(self.starts[term], self.starts[term + 1])
        return self.rows[part], self.impacts[part]

    def sums(self, terms: Sequence[int]) -> np.ndarray:
        """Each document's impacts of ``terms`` added up; exact, as sums stay far below 2**53."""
        lists = [self.list_of(t) for t in terms]
        if not lists:
            return np.zeros(len(self.ids))
        return np.bincount(np.concatenate([r for r, _ in lists]), np.concatenate([i for _, i in lists]), len(self.ids))


class Best:
    """The k best (score, id) pairs seen so far: higher scores first, then lower ids."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores, scores.astype(np.int64)), np.append(self.ids, ids)
        first = np.lexsort((ids, -scores))[: self.k]
        self.scores, self.ids = scores[first], ids[first]

    def to_beat(self) -> int:
        return int(self.scores[-1]) if len(self.scores) == self.k else 0


def paired(terms: Sequence[int], weights: np.ndarray) -> list[tuple[int, ...]]:
    """The terms that count, rarest first, two by two; an odd one stays alone."""
    ranked = sorted((t for t in terms if weights[t] > 0), key=lambda t: (-weights[t], t))
    return [tuple(ranked[i : i + 2]) for i in range(0, len(ranked), 2)]


def intersect(counted: DataFrame, collection: Collection, queries: Sequence[Sequence[tuple[int, ...]]], k: int) -> DataFrame:
    """(kind, number, value) from the intersection lists of all pairs, computed once before any query is answered.

    ``bound``: the most that a pair, by its place among all distinct pairs, adds
    to any document, both terms or one of them present. ``least``: a score that
    some document surely reaches for the query of that number, up to ``k`` per task and query.
    """
    pairs = sorted({p for query in queries for p in query})
    numbers = {p: i for i, p in enumerate(pairs)}
    own = [[numbers[p] for p in query] for query in queries]

    def joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bounds = np.zeros(len(pairs), dtype=np.int64)
        least = [Best(k) for _ in queries]
        for batch in batches:
            block = Block(batch, collection)
            other = np.zeros(len(block.ids), dtype=np.int64)
            common = []
            for i, pair in enumerate(pairs):
                rows, impacts = block.list_of(pair[0])
                most = impacts.max(initial=0)
                if len(pair) == 2:
                    other[rows] = impacts
                    also, more = block.list_of(pair[1])
                    joint = other[also]
                    other[rows] = 0
                    both = joint > 0
                    most = max(most, more.max(initial=0))
                    rows, impacts = also[both], (joint + more)[both]
                common.append((rows, impacts))
                bounds[i] = max(bounds[i], most, impacts.max(initial=0))
            for query, best in zip(own, least):
                if query:
                    rows, impacts = (np.concatenate([common[i][side] for i in query]) for side in (0, 1))
                    scores = np.bincount(rows, impacts, len(block.ids))
                    good = np.flatnonzero(scores > best.to_beat())
                    if len(good):
                        best.add(scores[good], block.ids[good])
        yield pd.DataFrame({"kind": "bound", "number": np.arange(len(pairs)), "value": bounds})
        for q, best in enumerate(least):
            yield pd.DataFrame({"kind": "least", "number": q, "value": best.scores})

    return counted.mapInPandas(joined, "kind string, number int, value long")


def scan(
    counted: DataFrame, collection: Collection, queries: Sequence[Sequence[tuple[int, ...]]], bounds: dict[tuple[int, ...], int],
    to_beat: Sequence[int], k: int,
) -> DataFrame:
    """(query, doc_id, score): every task's ``k`` best documents per query, without those that surely miss the final ``k``."""

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ranked = [sorted(query, key=lambda p: bounds[p]) for query in queries]
        reach = [np.cumsum([bounds[p] for p in query]) for query in ranked]  # of the weakest pairs together
        best = [Best(k) for _ in queries]
        for batch in batches:
            block = Block(batch, collection)
            for query, below, kept, floor in zip(ranked, reach, best, to_beat):
                floor = max(floor, kept.to_beat(), 1)
                weak = int(np.searchsorted(below, floor))  # with these pairs alone no document gets there
                scores = block.sums([t for pair in query[weak:] for t in pair])
                for i in range(weak, 0, -1):
                    alive = np.flatnonzero((scores > 0) & (scores + below[i - 1] >= floor))
                    if not len(alive):
                        break
                    more = block.sums(query[i - 1])
                    narrowed = np.zeros(len(scores))
                    narrowed[alive] = scores[alive] + more[alive]
                    scores = narrowed
                good = np.flatnonzero(scores >= floor)
                if len(good):
                    kept.add(scores[good], block.ids[good])
        for q, kept in enumerate(best):
            yield pd.DataFrame({"query": q, "doc_id": kept.ids, "score": kept.scores})

    return counted.mapInPandas(found, "query int, doc_id long, score long")


def _answer(docs: DataFrame, queries: list[list[bytes]], k: int) -> DataFrame:
    """(query, rank, doc_id, score) for some queries, given by their distinct terms."""
    terms = sorted(set().union(*queries))
    numbers = {term: i for i, term in enumerate(terms)}
    counted, _ = stage(count_terms(docs, terms), "term-counts")
    collection = Collection.measure(counted, len(terms))
    pairs = [paired([numbers[t] for t in query], collection.weights) for query in queries]
    distinct = sorted({p for query in pairs for p in query})
    lists, _ = stage(intersect(in_small_batches(counted), collection, pairs, k), "term-pairs")
    # One row per pair and per query.
    bounds = {distinct[r.number]: r.value for r in lists.where("kind = 'bound'").groupBy("number").agg(F.max("value").alias("value")).collect()}
    order = Window.partitionBy("number").orderBy(F.desc("value"))
    kth = lists.where("kind = 'least'").withColumn("at", F.row_number().over(order)).where(F.col("at") == k)
    known = {r.number: r.value for r in kth.collect()}
    found = scan(counted, collection, pairs, bounds, [known.get(q, 0) for q in range(len(queries))], k)
    ranked = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` documents of ``docs`` that match each item's text best.

    Terms are runs of letters, digits and characters beyond ASCII, in any case
    of A-Z. With N documents that have terms, L terms in them all and df holders
    of a term, the term weighs ``floor(1000 ln((2N+2)/(2df+1)))``. It adds that
    weight times ``10**9 tf div (1000 tf + 8 m)`` to a document of n terms that has
    it tf times, where ``m = 10 + 90 n N div L``. Equal scores rank by ascending doc_id.

    Only documents with a score above 0 are returned. Null or empty texts have
    no terms: such documents count for nothing, such items get no rows. Repeated
    documents are ranked one by one, each repeated item gets its own rows, and a
    null doc_id ranks before others of its score. Other columns are ignored.
    Items are answered in groups of up to ``TERMS_AT_ONCE`` terms, each with one
    reading of all texts.
    """
    item_type = items.schema["item_id"].dataType
    schema = f"item_id {item_type.simpleString()}, query int"
    spark, answers = docs.sparkSession, None
    docs = docs.select("doc_id", "text")

    def answered(ids: list, queries: list[list[bytes]]) -> DataFrame:
        names = spark.createDataFrame(list(zip(ids, range(len(ids)))), schema)
        return _answer(docs, queries, k).join(F.broadcast(names), "query")

    ids, queries, size = [], [], 0
    for row in items.select("item_id", "text").toLocalIterator():
        terms = sorted(set(terms_of(row.text)))
        if ids and size + len(terms) > TERMS_AT_ONCE:
            part = answered(ids, queries)
            answers = part if answers is None else answers.unionByName(part)
            ids, queries, size = [], [], 0
        ids.append(row.item_id)
        queries.append(terms)
        size += len(terms)
    part = answered(ids, queries)
    answers = part if answers is None else answers.unionByName(part)
    return answers.select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")
