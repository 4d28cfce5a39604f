"""Packing documents into training sequences of a fixed number of tokens.

Pieces of documents are dealt at random to blocks of bounded size, and each
block is packed by itself: a first-fit pass gives the start, then a local
search empties the least filled sequences. It moves documents to sequences
that have room, exchanges one document for one, or two for one. Every step
makes the fuller sequence fuller, so the sum of squared fills only grows and
the search ends.
"""

from __future__ import annotations

import json
import re
import string
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from itertools import chain, filterfalse, islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.llm.batches import in_small_batches
from retailflow.llm.token_counts import in_portions
from retailflow.sources.staging import stage

CHARS_AT_ONCE = 2_000_000
CACHED_WORDS = 500_000
# Plain words are Latin letters, whose lower case has one form however text is normalised, and signs behind them.
LETTERS = "".join(c for c in map(chr, range(0x250)) if c.isalpha() and c == c.lower())
SIGNS = re.escape("".join(c for c in string.punctuation if c not in "'|<"))
PLAIN = re.compile(f"[{LETTERS}]+[{SIGNS}]*|[{SIGNS}]+")
LETTER_THEN_SIGN = re.compile(f"(?<=[{LETTERS}])(?=[{SIGNS}])")
WORD_END, END_SIGN = "</w>", "\0"  # how the vocabulary and our byte pairs mark the end of a word
ID_BYTES = 4
_ids: dict[int, dict[str, bytes]] = {}  # of this Python worker, by tokenizer


def lower_plain(text: str) -> str:
    """``text`` with A-Z lower-cased, unless it may hold special tokens, which depend on the case."""
    return text if "<|" in text else text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


class WordPairs:
    """The tokenizer's merges for plain words, as byte pairs: many words at a time and without its text clean-up."""

    def __init__(self, model: dict):
        import tiktoken
        from tokenizers.pre_tokenizers import ByteLevel

        vocabulary = model["vocab"]
        # Bytes that print stand for themselves; the others take the signs from U+0100 on, in order.
        signs = sorted(ByteLevel.alphabet())
        shown = {ord(c): c for c in signs if ord(c) < 256}
        shown |= zip([b for b in range(256) if b not in shown], [c for c in signs if ord(c) >= 256])
        byte_of = {c: bytes([b]) for b, c in shown.items()}
        spell = lambda piece: b"".join(map(byte_of.__getitem__, piece.removesuffix(WORD_END))) + END_SIGN.encode() * piece.endswith(WORD_END)
        pieces = [shown[b] for b in range(256)] + [shown[b] + WORD_END for b in range(256)]
        pieces += ["".join(pair if isinstance(pair, list) else pair.split(" ")) for pair in model["merges"]]
        ranks = {spell(piece): rank for rank, piece in enumerate(pieces)}
        self.ids = np.array([vocabulary[p] for p in pieces], dtype="<u4")
        self.pairs = tiktoken.Encoding("words", pat_str=rf"\n|[^\n{END_SIGN}]+{END_SIGN}", mergeable_ranks=ranks, special_tokens={})

    def encode(self, words: Sequence[str]) -> Iterator[bytes]:
        """Ids of each of some plain words."""
        text = LETTER_THEN_SIGN.sub(END_SIGN, "\n".join([*words, ""])).replace("\n", f"{END_SIGN}\n")
        ranks = np.array(self.pairs.encode_ordinary(text), dtype=np.int64)
        raw, start = self.ids[ranks].tobytes(), 0
        for end in (np.flatnonzero(ranks == ord("\n")) * ID_BYTES).tolist():
            yield raw[start:end]
            start = end + ID_BYTES


class WordTokenizer:
    """Token ids of texts by a tokenizer that drops case and white space, each distinct word made once."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        if "Lowercase" not in json.dumps(parts["normalizer"]) or parts["model"]["end_of_word_suffix"] != WORD_END:
            raise ValueError("the tokenizer must drop case and white space and mark the ends of words")
        self.pairs = WordPairs(parts["model"])
        self.known = _ids.setdefault(zlib.crc32(definition.encode()), {})

    def _learn(self, words: set[str]) -> None:
        """Encode new words: plain ones by their byte pairs, all others by the tokenizer itself."""
        plain = list(filter(PLAIN.fullmatch, words))
        self.known.update(zip(plain, self.pairs.encode(plain), strict=True))
        others = [w for w in words if w not in self.known]
        for word, made in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self.known[word] = np.array(made.ids, dtype="<u4").tobytes()

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit numbers."""
        words = [lower_plain(t or "").replace("\n", " ").split(" ") for t in texts]
        new = set(filterfalse(self.known.__contains__, chain.from_iterable(words)))
        if len(self.known) > CACHED_WORDS:
            for word in list(islice(self.known, CACHED_WORDS // 2)):  # the oldest half
                del self.known[word]
            new = set().union(*words) - self.known.keys()
        self._learn(new)
        return [b"".join(map(self.known.__getitem__, w)) for w in words]


def tokenize(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0, keep_ids: bool = False) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: (doc_id, piece, start, length, ids_crc32), and ``ids`` if kept.

    Each document ends in ``end_id``, so a null or empty text is one piece of
    one token. Only documents longer than ``capacity`` are cut. The driver
    reads ``tokenizer_file``; executors need no copy.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    end = int(end_id).to_bytes(ID_BYTES, "little")
    width = capacity * ID_BYTES
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = None
        for batch in batches:
            tokenizer = tokenizer or WordTokenizer(definition)
            ids, at = batch["doc_id"].tolist(), 0
            for texts in in_portions(batch["text"].tolist(), CHARS_AT_ONCE):
                rows = []
                for doc_id, raw in zip(ids[at : at + len(texts)], tokenizer.encode(texts)):
                    raw += end
                    for k in range(0, len(raw), width):
                        part = raw[k : k + width]
                        row = (doc_id, k // width, k // ID_BYTES, len(part) // ID_BYTES, zlib.crc32(part))
                        rows.append((*row, part) if keep_ids else row)
                at += len(texts)
                out = pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")])
                yield out.astype({"doc_id": "Int64"})

    return in_small_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")).mapInPandas(pieces, schema)


class Bins:
    """Sequences under packing: the lengths in each, and where a given length can be found."""

    def __init__(self, lengths: np.ndarray, capacity: int):
        self.capacity = capacity
        self.items: list[list[int]] = []  # lengths in each bin
        self.room: list[int] = []
        self.holders: list[set[int]] = [set() for _ in range(capacity + 1)]  # bins with room that hold a length
        self.most = np.full(capacity + 1, -1)  # the most room beside a length
        self._first_fit(np.sort(lengths)[::-1].tolist())

    def _first_fit(self, lengths: list[int]) -> None:
        """Longest first, each into the bin that it fills best."""
        rooms: list[tuple[int, int]] = []
        for length in lengths:
            k = bisect_left(rooms, (length, -1))
            if k < len(rooms):
                room, b = rooms.pop(k)
                self.items[b].append(length)
            else:
                room, b = self.capacity, len(self.items)
                self.items.append([length])
                self.room.append(0)
            self.room[b] = room - length
            if self.room[b]:
                insort(rooms, (self.room[b], b))
        for b in range(len(self.items)):
            self._enter(b)

    def _enter(self, b: int) -> None:
        if self.room[b]:
            for length in set(self.items[b]):
                self.holders[length].add(b)
                self.most[length] = max(self.most[length], self.room[b])

    def _leave(self, b: int) -> None:
        for length in set(self.items[b]):
            self.holders[length].discard(b)
            self.most[length] = max((self.room[x] for x in self.holders[length]), default=-1)

    def _change(self, b: int, out: Sequence[int], into: Sequence[int]) -> None:
        for length in out:
            self.items[b].remove(length)
        self.items[b].extend(into)
        self.room[b] += sum(out) - sum(into)

    def _step(self, source: int) -> bool:
        """Shift tokens from bin ``source`` to a fuller bin: the step that shifts most, if there is any."""
        own = self.items[source]
        values, counts = np.unique(own, return_counts=True)
        i, j = np.triu_indices(len(values))
        i, j = (k[(i != j) | (counts[i] > 1)] for k in (i, j))
        sizes = np.concatenate([values, values[i] + values[j]])  # of every single document and every pair
        # An exchange against a length y frees size - y here and must fit beside y there, so the least such y is best.
        against = np.searchsorted(np.maximum.accumulate(self.most + np.arange(self.capacity + 1)), sizes)
        k = int(np.argmax(sizes - against))
        shift, length = int(sizes[k] - against[k]), int(against[k])
        group = (int(values[k]),) if k < len(values) else (int(values[i[k - len(values)]]), int(values[j[k - len(values)]]))
        movable = int(values[values <= self.rooms_most()].max(initial=0))
        if movable > max(shift, 0):
            shift, length, group = movable, 0, (movable,)
        if shift <= 0:
            return False
        among = self.holders[length] if length else self.open
        other = min((b for b in among if self.room[b] >= shift), key=lambda b: (self.room[b], b), default=None)
        if other is None or self.room[other] - shift >= self.room[source]:
            return False
        self._leave(other)
        self._change(other, [length] * bool(length), group)
        self._change(source, group, [length] * bool(length))
        self._enter(other)
        if not self.room[other]:
            self.open.discard(other)
        return True

    def rooms_most(self) -> int:
        """The most room in any bin that is not the one being emptied."""
        return int(self.most.max())

    def search(self) -> None:
        """Try to empty each bin that has room, least filled first."""
        self.open = {b for b, room in enumerate(self.room) if room}
        for source in sorted(self.open, key=lambda b: (-self.room[b], b)):
            if source not in self.open:
                continue
            self._leave(source)
            self.open.discard(source)
            while self.items[source] and self._step(source):
                pass
            if self.items[source]:
                self._enter(source)
                if self.room[source]:
                    self.open.add(source)


def pack_lengths(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """A bin number for each length (1 to ``capacity``), few bins and none over ``capacity``."""
    bins = Bins(lengths, capacity)
    bins.search()
    filled = [items for items in bins.items if items]
    flat = np.array([x for items in filled for x in items], dtype=np.int64)
    owner = np.repeat(np.arange(len(filled)), [len(items) for items in filled])
    out = np.empty(len(lengths), dtype=np.int64)
    out[np.argsort(lengths, kind="stable")] = owner[np.argsort(flat, kind="stable")]
    return out


def pack(pieces: DataFrame, capacity: int = 2048, block_rows: int = 50_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (a table with ``length``, staged or cheap to read again).

    Pieces as long as a sequence fill one each. The others are dealt to blocks
    of about ``block_rows`` by a hash; a block leaves at most a few sequences
    emptier than one pack of everything would. Offsets in a sequence follow
    each other without gaps. Equal rows are separate pieces; an empty table
    gives an empty result.
    """
    rows = pieces.count()
    blocks = max(1, -(-rows // block_rows))
    names = pieces.columns
    schema = pieces.select("*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema

    def packed(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["length", *[c for c in ("doc_id", "piece") if c in names]]).reset_index(drop=True)
        bins = pack_lengths(block["length"].to_numpy(), capacity)
        block["sequence_id"] = bins * blocks + key[0]
        block["offset"] = block.groupby(bins)["length"].cumsum() - block["length"]
        return block[[*names, "sequence_id", "offset"]]

    place = F.pmod(F.xxhash64(*[c for c in ("doc_id", "piece", "start") if c in names], "length"), F.lit(blocks))
    return pieces.groupBy(place.alias("_block")).applyInPandas(packed, schema)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0, keep_ids: bool = False) -> DataFrame:
    """Tokenize ``docs`` and pack the pieces; see :func:`tokenize` and :func:`pack`.

    The pieces are staged under the shared checkpoint folder, so texts are tokenized once.
    """
    pieces, _ = stage(tokenize(docs, tokenizer_file, capacity, end_id, keep_ids), "token-pieces")
    return pack(pieces, capacity)
