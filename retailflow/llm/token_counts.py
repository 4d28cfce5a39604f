"""Counting the tokens of a sentencepiece BPE model without making the tokens.

Texts are cut into pre-tokens that no piece of the vocabulary reaches across:
a word with the spaces before it, or a line break. Each distinct pre-token is
counted once. The characters of many pre-tokens lie in one flat array; in each
round every pre-token applies its own lowest-ranked pair, all at the same time,
until no pair is left. The symbols that survive are the tokens.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.llm.batches import in_small_batches

SPACE = "▁"  # how the vocabulary writes a space
NONE = np.int64(2**31 - 1)
PRE_TOKEN = re.compile(r" *[^ \n]+|\n| +")
CHARS_AT_ONCE = 2_000_000
CACHED_WORDS = 500_000
_counts: dict[str, dict[str, int]] = {}  # of this Python worker, by model


class PieceMerges:
    """The pairs that a vocabulary can merge, as sorted arrays."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        sp = SentencePieceProcessor(model_proto=model)
        usable = [i for i in range(sp.get_piece_size()) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
        piece = {sp.id_to_piece(i): i for i in usable}
        if any("\n" in p or SPACE in p.lstrip(SPACE) for p in piece):
            raise ValueError("pieces of this model reach across words or lines")
        self.size = sp.get_piece_size()
        self.char_ids = np.arange(0x110000, dtype=np.int64) + self.size
        for p, i in piece.items():
            if len(p) == 1:
                self.char_ids[ord(p)] = i
        scores = {s: r for r, s in enumerate(sorted({sp.get_score(i) for i in usable}, reverse=True))}
        symbol = lambda s: piece.get(s, self.char_ids[ord(s)] if len(s) == 1 else None)
        pairs = [
            (int(a) << 32 | int(b), scores[sp.get_score(i)], i)
            for p, i in piece.items()
            for k in range(1, len(p))
            if (a := symbol(p[:k])) is not None and (b := symbol(p[k:])) is not None
        ]
        self.keys, self.ranks, self.made = (np.array(x, dtype=np.int64) for x in zip(*sorted(pairs)))
        # Pieces that can grow at once by a pair of no higher rank: they are made one at a time.
        rank_of = np.full(self.size + 0x110000, -1, dtype=np.int64)
        rank_of[self.made] = self.ranks
        early = np.concatenate([side[rank_of[side] >= self.ranks] for side in (self.keys >> 32, self.keys & 0xFFFFFFFF)])
        shared = np.bincount(np.unique(np.stack([self.ranks, self.made]), axis=1)[0]) > 1
        self.alone = np.zeros(self.size, dtype=bool)
        self.alone[early] = True
        self.alone[self.made[shared[self.ranks]]] = True

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged piece of each pair; rank ``NONE`` where the vocabulary has no such piece."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        found = self.keys[at] == keys
        return np.where(found, self.ranks[at], NONE), self.made[at]

    def count(self, words: list[str]) -> np.ndarray:
        """Tokens of each non-empty pre-token. Characters outside the vocabulary count by their UTF-8 bytes."""
        chars = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        symbols = self.char_ids[chars]
        owner = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), dtype=np.int64, count=len(words)))
        cost = np.where(symbols < self.size, 1, 1 + (chars > 0x7F) + (chars > 0x7FF) + (chars > 0xFFFF))
        totals = np.zeros(len(words), dtype=np.int64)
        ranks, made = self.look_up(symbols, np.append(symbols[1:], 0))
        ranks[np.append(owner[1:] != owner[:-1], True)] = NONE
        while len(symbols):
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lengths = np.diff(np.append(starts, len(symbols)))
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), lengths)
            done = lowest == NONE
            if done.any():
                totals += np.bincount(owner[done], weights=cost[done], minlength=len(words)).astype(np.int64)
                symbols, owner, cost, ranks, made, lowest = (x[~done] for x in (symbols, owner, cost, ranks, made, lowest))
                continue
            at = np.flatnonzero(ranks == lowest)
            # Of pairs that overlap, every second one; of pieces made alone, the first of each pre-token.
            run = np.flatnonzero(np.append(True, np.diff(at) != 1))
            even = (np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))) % 2 == 0
            first = np.append(True, owner[at[1:]] != owner[at[:-1]])
            single = np.zeros(len(totals), dtype=bool)
            single[owner[at[self.alone[made[at]]]]] = True
            at = at[np.where(single[owner[at]], first, even)]
            symbols[at] = made[at]
            stay = np.ones(len(symbols), dtype=bool)
            stay[at + 1] = False
            last = np.append(owner[1:] != owner[:-1], True)
            last[at] = last[at + 1]
            new = np.cumsum(stay)[at] - 1
            symbols, owner, cost, ranks, made, last = (x[stay] for x in (symbols, owner, cost, ranks, made, last))
            touched = np.concatenate([new, new[new > 0] - 1])
            ranks[touched[last[touched]]] = NONE
            touched = touched[~last[touched]]
            ranks[touched], made[touched] = self.look_up(symbols[touched], symbols[touched + 1])
        return totals


def pre_tokens(text: str) -> list[str]:
    """``text`` in parts that tokens never reach across, spaces written as the vocabulary does. Parts may be empty."""
    if not text:
        return []
    text = " " + text.replace(SPACE, " ")
    if "  " in text or "\0" in text:
        parts = PRE_TOKEN.findall(text)
    else:
        parts = text.replace("\n", "\0\n\0").replace(" ", "\0 ").split("\0")
    return parts


def count_texts(texts: list[str | None], merges: PieceMerges, known: dict[str, int]) -> list[int]:
    """Tokens of each text; ``known`` keeps the counts of pre-tokens for later calls."""
    parts = [pre_tokens(t or "") for t in texts]
    new = list(set().union(*parts) - known.keys())
    if len(known) + len(new) > CACHED_WORDS:
        known.clear()
        new = list(set().union(*parts))
    known[""] = 0
    new = [w for w in new if w]
    known.update(zip(new, merges.count([w.replace(" ", SPACE) for w in new]).tolist() if new else []))
    return [sum(map(known.__getitem__, p)) for p in parts]


def in_portions(texts: list[str | None], most: int) -> Iterator[list[str | None]]:
    """``texts`` in order, in lists of about ``most`` characters or a single longer text."""
    portion, size = [], 0
    for text in texts:
        portion.append(text)
        size += len(text or "")
        if size >= most:
            yield portion
            portion, size = [], 0
    if portion:
        yield portion


def token_count(text: Column, model_file: str) -> Column:
    """Tokens of ``text`` as the sentencepiece model gives them, without begin and end marks, as a long.

    The driver reads ``model_file``; executors need no copy. A null or empty
    text has no tokens. Strings such as ``<s>`` inside a text are plain text.
    """
    with open(model_file, "rb") as f:
        merges = PieceMerges(f.read())

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = _counts.setdefault(model_file, {})
        for batch in batches:
            out = [n for portion in in_portions(batch.tolist(), CHARS_AT_ONCE) for n in count_texts(portion, merges, known)]
            yield pd.Series(out, dtype="int64")

    return counted(text)


def with_token_counts(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` to ``docs``; every row stays, other columns are carried along."""
    names = [c for c in docs.columns if c.lower() not in ("n_bytes", "n_tokens", "over_limit")]
    counted = in_small_batches(docs).select(
        *names, F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), token_count(F.col("text"), model_file).alias("n_tokens")
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
