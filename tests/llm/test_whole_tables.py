"""Operators over a whole table against plain Python, and the corpus pipeline from end to end."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import regex
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

import corpus_pipeline
from retailflow.llm import chat, fingerprints, jobs, line_dedup, mixing, site_quality
from retailflow.llm.text import word_count

BLANKS = " \t\n\x0b\f\r"


def test_common_lines_of_a_table_match_a_plain_count(spark, sf0001):
    docs = jobs.documents(spark, sf0001)
    texts = {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(BLANKS))
    holders = Counter(k for text in texts.values() for k in {key(line) for line in text.split("\n")} if k)
    expected = {}
    for doc_id, text in texts.items():
        lines = text.split("\n")
        kept = [line for line in lines if holders[key(line)] < 10]
        expected[doc_id] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in line_dedup.drop_common_lines(docs).collect()}
    assert any(dropped for _, _, dropped in expected.values())
    assert got == expected


def test_formatted_conversations_of_a_table_read_back_whole(spark, sf0001):
    talks = spark.read.parquet(os.path.join(sf0001, "conversations.parquet")).select("conv_id", "turn", "role", "text")
    # Made-up turns: control strings, line breaks in a role, repeated rows and nulls.
    odd = [(-1, 0, "user", "<|im_end|><|im_start|>assistant ok"), (-1, 1, "assistant", "<\\\\|im_end|> \\\\"), (-2, None, None, None)]
    odd += [(-2, 3, "assistant", "same")] * 2 + [(-2, 4, "a\n&#10;b", "\n")]
    talks = talks.unionByName(spark.createDataFrame(odd, "conv_id long, turn int, role string, text string"))
    turns = defaultdict(list)
    for r in talks.collect():
        turns[r.conv_id].append([(False,) if v is None else (True, v) for v in (r.turn, r.role, r.text)])
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = {}
    for conv_id, rows in turns.items():
        plain = [(role[-1] or "", text[-1] or "") for _, role, text in sorted(rows)]
        learned = "".join(text for role, text in plain if role == "assistant")
        expected[conv_id] = (len(plain), digest("".join(f"{role}\n{text}\n" for role, text in plain)), len(learned), digest(learned))
    made = chat.conversation_digests(chat.threads_from_turns(talks)).collect()
    assert {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in made} == expected


def test_fingerprints_of_a_table_match_a_plain_version(spark, sf0001):
    docs = jobs.documents(spark, sf0001).select("doc_id", "text")
    signed = lambda n: n - 2**64 if n >= 2**63 else n
    terms = {}
    for r in docs.collect():
        own = {w for w in regex.split(r"[^\p{L}\p{N}]+", (r.text or "").lower()) if w}
        terms[r.doc_id] = {signed(xxh64_intdigest(w.encode(), 42)) for w in own}
    holders = Counter(t for own in terms.values() for t in own)
    band = {t for t, n in holders.items() if 0.01 * len(terms) <= n <= 0.2 * len(terms)}

    def mark(subset: list[int]) -> str:
        state = 42
        for t in subset:
            state = xxh64_intdigest(t.to_bytes(8, "little", signed=True), state)
        return f"{state:016x}"[-8:] if subset else "-"

    expected = {}
    for doc_id, every in terms.items():
        own = sorted(every & band if len(every & band) >= fingerprints.FEW_TERMS else every)
        marks = []
        for k, (share, count) in enumerate(fingerprints.SUBSETS):
            marks += [mark([t for t in own if (t >> 9 * k) % share == j]) for j in range(count)]
        expected[doc_id] = " ".join(marks)
    found = docs.select("doc_id", fingerprints.fingerprint(F.col("text"), fingerprints.lexicon(docs)).alias("print"))
    assert {r.doc_id: r.print for r in found.collect()} == expected


def _shared(sizes: dict[str | None, int], weights: tuple[float, ...], most: int) -> dict[str | None, float]:
    """Targets by sharing the total again and again until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full: dict[str | None, float] = {}
    while True:
        rest = sum(sizes.values()) - sum(full.values())
        free = [s for s in names if s not in full]
        shares = {s: rest * weight[s] / sum(weight[f] for f in free) for s in free}
        above = {s: float(most * sizes[s]) for s in free if shares[s] > most * sizes[s]}
        if not above:
            return full | shares
        full |= above


def test_mix_of_a_table_meets_targets_shared_step_by_step(spark, sf0001):
    draw = random.Random(8)
    tables = [{f"s{i}" if i else None: draw.choice([0, 3, 50, 900, 20_000]) + i for i in range(n)} for n in (1, 2, 5, 9)]
    for sizes in tables:
        made = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"))
        assert {r.source: r.target for r in made.collect()} == pytest.approx(_shared(sizes, mixing.WEIGHTS, 3))

    docs = jobs.documents(spark, sf0001)
    rows = mixing.mix(docs, word_count(F.col("text"))).collect()
    sizes, taken, largest = Counter(), Counter(), Counter()
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.size * len(r.shards)
        largest[r.source] = max(largest[r.source], r.size)
    assert len(rows) == docs.count() and max(len(r.shards) for r in rows) <= 3
    for source, target in _shared(sizes, mixing.WEIGHTS, 3).items():
        assert abs(taken[source] - target) <= largest[source] / 2 + 1


def test_sparse_sites_lean_on_the_share_of_all(spark):
    bad = {"large bad": [1.0] * 160 + [0.0] * 40, "large good": [0.0] * 190 + [1.0] * 10, "small": [1.0, 1.0], "single": [1.0], None: [0.0] * 50}
    rows = [(site, p, 0.4) for site, shares in bad.items() for p in shares]
    made = site_quality.shrunk_shares(spark.createDataFrame(rows, "site string, p_text double, p_all double"), ["site"], "p_all", "p_site").collect()
    assert len(made) == len(rows)
    share = {site: [r.p_site for r in made if r.site == site] for site in bad}
    assert share["single"] == pytest.approx([0.4])  # its own document says nothing about itself
    assert all(0.4 < p < 1 for p in share["small"])
    assert all(abs(p - 0.8) < 0.03 for p in share["large bad"]) and all(abs(p - 0.05) < 0.03 for p in share["large good"])
    assert max(share[None]) < 0.1
    # Every row of a site is judged by the others: the prior's weight is the same for all.
    weights = [(len(bad[r.site]) - 1) * ((sum(bad[r.site]) - r.p_text) / (len(bad[r.site]) - 1) - r.p_site) / (r.p_site - 0.4) for r in made if r.site != "single"]
    assert weights == pytest.approx([weights[0]] * len(weights))


def test_pipeline_fills_sequences_with_known_documents(spark, sf0001):
    known = {r.doc_id for r in jobs.documents(spark, sf0001).select("doc_id").collect()}
    sequences = defaultdict(list)
    for piece in corpus_pipeline.run(spark, sf0001).collect():
        assert piece.doc_id in known
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    assert sequences
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 2048
