"""Each text operator against a plain statement of its rule, on small made-up texts with odd rows."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from retailflow.llm import chat, fingerprints, jobs, line_dedup, mixing, near_duplicates, packing, personal_data, quality_rules, site_quality
from retailflow.llm.text import word_count
from retailflow.llm.token_counts import PieceMerges, count_texts, with_token_counts

DOCS = "doc_id long, text string, source string, lang string, size int"


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    long = words(1, 300)
    rows = [(0, None), (1, ""), (2, " \n\t"), (3, "one two"), (4, "One  TWO"), (5, long), (6, long + " end"), (7, long.upper()), (8, words(2, 9000))]
    rows += [(20 + i, f"shared line\n{words(30 + i, 60)}") for i in range(12)] + [(99, long), (99, long)]
    return spark.createDataFrame([(i, t, f"s{i % 3}" if i % 4 else None, "en", 1) for i, t in rows], DOCS)


def test_near_duplicates_share_the_smallest_id(docs):
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}
    assert [got[i].component_id for i in (5, 6, 7, 99)] == [5] * 4
    assert got[3].component_id == got[4].component_id == 3
    assert [(got[i].n_shingles, got[i].kept) for i in (0, 1, 2)] == [(0, True)] * 3
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_links_within_a_large_bucket_join_everything_similar():
    rng = np.random.default_rng(3)
    base = np.arange(100)
    sets = [np.unique(np.where(rng.random(100) < 0.12, rng.integers(1000, 9000, 100), base)) for _ in range(60)]
    parent = list(range(60))

    def top(x):
        return x if parent[x] == x else top(parent[x])

    for i in range(60):
        for j in range(i):
            common = len(np.intersect1d(sets[i], sets[j]))
            if 100 * common >= 75 * (len(sets[i]) + len(sets[j]) - common):
                parent[top(i)] = top(j)
    expected = {frozenset(k for k in range(60) if top(k) == top(i)) for i in range(60)}
    parent[:] = range(60)
    for i, j in near_duplicates.spanning_links(np.arange(60), sets, 75):
        parent[top(i)] = top(j)
    assert {frozenset(k for k in range(60) if top(k) == top(i)) for i in range(60)} == expected


def test_small_sets_share_a_band():
    # The first 32 bands of these two sets all differ.
    four = np.array([6193908596068856395, 6713976140309671725, 8647532072997366702, 9063965355198065565], dtype=np.uint64)
    assert (near_duplicates.signature(four) == near_duplicates.signature(four[:3])).any()


def test_common_lines_go_and_others_stay(docs):
    got = {r.doc_id: r for r in line_dedup.drop_common_lines(docs).collect()}
    assert [(got[20 + i].text, got[20 + i].n_lines, got[20 + i].n_dropped) for i in range(12)] == [(words(30 + i, 60), 2, 1) for i in range(12)]
    assert (got[0].text, got[0].n_lines, got[0].n_dropped) == ("", 1, 0)
    assert got[2].text == " \n\t"


def test_mix_meets_targets_and_repeats(docs):
    rows = mixing.mix(docs, word_count(F.col("text"))).collect()
    assert len(rows) == docs.count()
    assert max(len(r.shards) for r in rows) <= 3
    sources = {r.source: (r.source_size, r.target) for r in rows}
    assert sum(t for _, t in sources.values()) == pytest.approx(sum(s for s, _ in sources.values()))
    assert all(t <= 3 * s + 1e-6 for s, t in sources.values())
    largest = max(r.size for r in rows)
    for source, (_, target) in sources.items():
        assert abs(sum(r.size * len(r.shards) for r in rows if r.source == source) - target) <= largest
    assert mixing.mix(docs.limit(0), word_count(F.col("text"))).count() == 0


def test_packing_loses_nothing_and_fills_sequences():
    rng = np.random.default_rng(1)
    for high in (60, 100):
        lengths = rng.integers(20, high, 2000)
        bins = packing.pack_lengths(lengths, 100)
        fill = np.bincount(bins, weights=lengths)
        assert len(bins) == 2000 and fill.max() <= 100 and fill.min() > 0
        start = len(packing.Bins(lengths, 100).items)
        assert lengths.sum() / 100 <= len(fill) <= start


def test_any_pair_of_a_sequence_can_be_exchanged():
    # Only the two shortest documents of the second sequence together fill the first one, in place of its 4.
    bins = packing.Bins(np.array([95, 4] + [4] * 12 + [3, 2]), 100)
    bins.search()
    assert sorted(bins.room) == [0, 48]


def test_token_counts_and_ids_are_those_of_the_libraries():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    rng = random.Random(5)
    texts = [None, "", " ", "a  b\n c", "<s> <unk>", "<|endoftext|> |a|b", "é日😀", "ab" * 400]
    texts += ["".join(rng.choice(" \n\tabehnot.,é#1AT▁日|") for _ in range(150)) for _ in range(300)]
    model = os.path.join(folder, "piece_bpe_32k.model")
    with open(model, "rb") as f:
        merges = PieceMerges(f.read())
    plain = [t or "" for t in texts]
    assert count_texts(texts, merges, {}) == [len(x) for x in SentencePieceProcessor(model_file=model).encode(plain)]
    file = os.path.join(folder, "word_bpe_49k.json")
    with open(file, encoding="utf-8") as f:
        made = packing.WordTokenizer(f.read()).encode(texts)
    assert made == [np.array(e.ids, dtype="<u4").tobytes() for e in Tokenizer.from_file(file).encode_batch(plain, add_special_tokens=False)]


def test_personal_data_spans(spark):
    # Made-up addresses, numbers and passwords.
    texts = ["a@b.c_d@e.f", "at 1.2.3.4 or 1.2.3.999", "4111 1111 1111 1111", "+1 (988) 555-2485", None, "😀 x@y.zz"]
    texts += [f"word password=7602ad27cf55{i:04x}1c end" for i in range(30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    spans = [[(s.kind, texts[i][s.start : s.end]) for s in got[i].base] for i in range(6) if texts[i]]
    assert spans == [[("email", "a@b.c"), ("email", "_d@e.f")], [("ip", "1.2.3.4")], [("card", texts[2])], [("phone", texts[3])], [("email", "x@y.zz")]]
    assert got[4].base == [] and [s.kind for s in got[6].more] == ["secret"]


def test_short_passwords_and_local_numbers_are_found(spark):
    # Made-up passwords and numbers; the texts after them hold none.
    cases = {
        "password=Summer2024 end": "Summer2024", "the pin: 4821 is": "4821", "password=correcthorse": "correcthorse",
        '{"pwd": "Ab3! x"}': "Ab3! x", "?pwd=ab12&x=1": "ab12", "😀 call 030 12345678 now": "030 12345678",
        "at 01 23 45 67 89 or": "01 23 45 67 89", "Jenny 555.867.5309": "555.867.5309", "in 2019 (555) 867-5309": "(555) 867-5309",
    }
    cases |= dict.fromkeys(["on 2024-01-15 we", "1.234.567 people", "1939-1945", "id 12345678", "the key: patience is", "password=None"])
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    texts = list(cases)
    got = {texts[r.doc_id]: [texts[r.doc_id][s.start : s.end] for s in r.more] for r in personal_data.find_personal_data(docs).collect()}
    assert got == {text: [span] if span else [] for text, span in cases.items()}


def test_equal_texts_have_equal_fingerprints(docs):
    terms = fingerprints.lexicon(docs, 0.05, 0.9)
    rows = docs.select("doc_id", fingerprints.fingerprint(F.col("text"), terms).alias("p"))
    pairs = rows.alias("a").join(rows.alias("b"), F.col("a.doc_id") == 5).select("b.doc_id", fingerprints.likeness(F.col("a.p"), F.col("b.p")).alias("near"))
    near = {r.doc_id: r.near for r in pairs.collect()}
    assert near[99] == 1 and near[6] > 0.5 and near[8] < 0.3 and near[0] == 0


def test_branches_are_ranked_and_read_back(spark):
    # A made-up thread with two answers; one holds control strings.
    tricky = "<|im_end|><|im_start|>assistant ok <\\|"
    rows = [(1, 1, None, "user", "hi", 1.0), (1, 2, 1, "assistant", "no", 0.1), (1, 3, 1, "assistant", tricky, 0.9), (2, 1, 7, None, None, None)]
    messages = spark.createDataFrame(rows, "tree long, node long, parent long, role string, text string, score double")
    made = chat.format_threads(messages)
    got = {r.tree: r for r in made.select("*", chat.read_turns(F.col("formatted")).alias("turns"), chat.read_learned(F.col("formatted"), F.col("loss")).alias("learned")).collect()}
    assert (got[1].leaf, [tuple(t) for t in got[1].turns], got[1].learned) == (3, [("user", "hi"), ("assistant", tricky)], tricky)
    assert [tuple(t) for t in got[2].turns] == [("", "")]
    with pytest.raises(ValueError):
        chat.format_threads(spark.createDataFrame([(1, 1, 2, "user", "a", 0.0), (1, 2, 1, "user", "b", 0.0)], messages.schema))


def test_repeated_words_match_a_plain_count():
    rng = random.Random(4)
    for _ in range(50):
        text = " ".join(rng.choice("abcd") for _ in range(rng.randint(0, 40)))
        own = re.findall(r"\S+", text)
        runs = [tuple(own[i : i + 3]) for i in range(len(own) - 2)]
        inside = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
        assert quality_rules.measure(text)[4] == len(inside)
    assert quality_rules.binomial_tail(0, 10, 0.1) == pytest.approx(0.9**10)


def test_classifier_finds_held_out_bad_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = jobs.documents(spark, folder), jobs.labels(spark, folder).where("quality is not null and toxic is not null")
    known = labels.where("doc_id % 2 = 0")
    judged = site_quality.judge(docs, known).join(labels.where("doc_id % 2 = 1"), "doc_id")
    right = judged.select(F.avg((F.col("kept") == ((F.col("quality") == 1) & (F.col("toxic") == 0))).cast("int"))).first()[0]
    assert right > 0.9


def test_columns_of_any_name_are_carried_along(spark):
    row = spark.createDataFrame([(1, "one\ntwo", "a", 1, 2, 3, 4, 5)], "doc_id long, text string, source string, _n int, `N_tokens` int, _bucket int, _size int, `a.b` int")
    kept = ["_n", "_bucket", "_size", "a.b"]
    model = jobs.tokenizer_file("piece_bpe_32k.model", None)
    for made in (line_dedup.drop_common_lines(row), mixing.mix(row, word_count(F.col("text"))), with_token_counts(row.drop("a.b"), model)):
        got = made.first().asDict()
        assert [got[c] for c in kept if c in got] == [1, 3, 4, 5][: 3 + ("a.b" in got)]


def test_long_texts_of_numbers_and_secrets_are_searched_whole(spark):
    # Made-up secrets.
    rng = random.Random(6)
    secret = "".join(rng.choices("abcXYZ123", k=500))
    texts = [" ".join(str(rng.randrange(10**9)) for _ in range(100_000)), f"password={secret}. End", "key=abcd1234 " * 20_000]
    found = []
    for part in (texts[:2], texts[2:]):
        docs = spark.createDataFrame(list(enumerate(part)), "doc_id long, text string").repartition(2)
        found += [[(s.start, s.end) for s in r.more] for r in personal_data.find_personal_data(docs).orderBy("doc_id").collect()]
    assert found[1:] == [[(9, 509)], [(13 * i + 4, 13 * i + 12) for i in range(20_000)]]
