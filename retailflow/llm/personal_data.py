"""Finding personal data and secrets in texts.

Well-formed addresses and numbers (e-mail, IP, card, phone) are found by
pattern and check. Other strings, such as passwords, keys and local phone
numbers, have no sure form. For these wide patterns propose spans of three
sorts: long runs of letters and digits, values assigned to a word such as
"password", and numbers in groups. Several labelers vote on each: by form, by
known words before the span, and by the signs around it. How far each labeler
can be trusted is estimated for every sort from how they agree, by
expectation-maximisation over the few possible vote patterns. The estimated
labels then train the final classifier, which also looks at the span's length
and mix of characters.
"""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import product

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from retailflow.llm.text import before_each, once
from retailflow.sources.staging import stage

# Patterns find what the plain forms in the comments find, but start only where a match can start.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"  # name@host.domain
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"  # four numbers with dots
CARD = r"(?:\G|(?<![0-9]))[0-9]++(?:[\x20-][0-9]++)*+"  # digits, single blanks or hyphens between
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"  # + and digits with signs between
KINDS = ("email", "ip", "card", "phone")

SECRET_WORDS = ("password", "passwd", "pwd", "token", "secret", "key", "apikey", "auth", "login", "pin")
CONTACT_WORDS = ("phone", "tel", "telephone", "call", "fax", "mobile", "cell", "sms", "contact")
ONLY_SECRET = "password|passwd|pwd|apikey|api[_-]key|pin"  # words that hardly stand before anything else

# Proposals of the wide patterns.
RUN = r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{12,}+"  # letters and digits mixed
ASSIGN = r"[\"']?[\x20\t]{0,3}[:=][\x20\t]{0,3}"
CUE = rf"(?i:(?:password|passwd|pwd|(?<![A-Za-z])(?:{'|'.join(SECRET_WORDS)})){ASSIGN})"
# In quotes all up to the closing one; else up to white space or the next assignment. Closing punctuation is taken off later.
VALUE = (
    r"(?:\"[^\"\n]++(?=\")|'[^'\n]++(?=')"
    r"|(?![=:])[^\s\"'<>&,;]*+(?:[&,;](?![\w-]++[=:])[^\s\"'<>&,;]*+)*+)"
)
CLOSING = ".,;:)]}"
JOIN = r"(?:\)[\x20/-]?|[\x20./ -]|\x20[/-]\x20)"  # signs between the groups of a number
NUMBER = (
    r"(?<![\p{L}0-9_+.,$€£#/-])(?:"
    rf"\(?[0-9]{{3}}{JOIN}[0-9]{{3}}{JOIN}[0-9]{{4}}(?![\p{{L}}0-9_-])"
    rf"|[0-9]{{2}}(?:[\x20.-][0-9]{{2}}){{4}}(?![\p{{L}}0-9_-])"
    rf"|\(?0[0-9]{{1,4}}{JOIN}[0-9]{{5,8}}(?![\p{{L}}0-9_-])"
    rf"|(?<![0-9]\x20)\(?[0-9](?:{JOIN}?[0-9]){{6,11}}(?!{JOIN}?[0-9]|[\p{{L}}_])"
    rf"|(?<=(?i:{'|'.join(CONTACT_WORDS)})\.?[\x20]?[:=][\x20]?)[0-9](?:{JOIN}?[0-9]){{2,5}}(?!{JOIN}?[0-9]|[\p{{L}}_]))"
)
# Numbers that read as a date, years, thousands or a decimal.
OTHER_NUMBER = (
    r"^([0-9]{4}([./-])[0-9]{1,2}\2[0-9]{1,2}|[0-9]{1,2}([./-])[0-9]{1,2}\3[0-9]{4}"
    r"|(1[0-9]|20)[0-9]{2}([\x20/-]|\x20-\x20)(1[0-9]|20)[0-9]{2}|[0-9]{1,3}([\x20. ][0-9]{3})+|[0-9]+\.[0-9]+)$"
)
PHONE_FORM = r"^(\(?[0-9]{3}[^0-9]+[0-9]{3}[^0-9]+[0-9]{4}|[0-9]{2}([^0-9][0-9]{2}){4}|\(?0[0-9]{1,4}[^0-9]+[0-9].*)$"
NOTHING = "^(?i:none|null|nil|true|false)$"
STAND_INS = r"^(?i:yes|no|str|string|required|optional|password|passwd|pwd|token|secret|key|pin|(.)\1*)$"
BEFORE, AFTER = 24, 4  # characters around a span that labelers look at
SPANS = "array<struct<start:int,end:int,found:string,before:string,after:string>>"
SORTS = {"run": "secret", "value": "secret", "number": "contact"}  # and the kind of their spans
LABELERS = ("form", "known_word", "assigned", "variety")
SURE = 0.9
PRIOR = 20  # spans of each class that the first guess counts as


def matches(text: Column, pattern: str) -> Column:
    """Array of (start, end, found, before, after) for the matches of ``pattern``, in characters, end exclusive."""
    gaps = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def placed(found: Column, gaps: Column) -> Column:
        lengths = F.transform(found, lambda f, i: F.length(F.get(gaps, i)) + F.length(f))
        span = lambda starts, f, i: once(
            F.get(starts, i) + F.length(F.get(gaps, i)),
            lambda start: F.struct(
                start.alias("start"), (start + F.length(f)).alias("end"), f.alias("found"),
                F.right(F.get(gaps, i), F.lit(BEFORE)).alias("before"), F.left(F.get(gaps, i + 1), F.lit(AFTER)).alias("after"),
            ),
        )
        return once(before_each(lengths, F.lit(0), lambda a, b: a + b), lambda starts: F.transform(found, lambda f, i: span(starts, f, i)))

    return once(found, lambda f: F.when(F.size(f) > 0, once(gaps, lambda g: placed(f, g))).otherwise(F.array().cast(SPANS)))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: once(d.cast("int") * (1 + i % 2), lambda v: F.when(v > 9, v - 9).otherwise(v)))
    return F.aggregate(values, F.lit(0), lambda total, v: total + F.coalesce(v, F.lit(0))) % 10 == 0


def _well_formed(kind: str, found: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(found, r"\."), lambda p: F.regexp_replace(p, "^0+(?=[0-9])", "").rlike("^([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.length(_digits(found)).between(13, 19) & _luhn(_digits(found))
    if kind == "phone":
        return F.length(_digits(found)).between(9, 15)
    return F.lit(True)


def _find(text: Column, kind: str, pattern: str, needs: str) -> Column:
    """Well-formed matches as (kind, start, end, ...); texts without the sign ``needs`` are not searched."""
    spans = F.filter(matches(text, pattern), lambda s: _well_formed(kind, s["found"]))
    return F.when(text.rlike(needs), spans).otherwise(F.array().cast(SPANS))


def _values(text: Column) -> Column:
    """Values assigned to a secret word, with that word as ``before``; ``closing`` marks those that end their line."""

    def value(span: Column) -> Column:
        head = F.regexp_extract(span["found"], f"^{CUE}[\"']?", 0)
        whole = F.substring(span["found"], F.length(head) + 1, F.length(span["found"]))
        return once(F.struct(head.alias("head"), F.when(head.rlike("[\"']$"), whole).otherwise(F.rtrim(whole, F.lit(CLOSING))).alias("found")), lambda v: trimmed(span, v))

    def trimmed(span: Column, v: Column) -> Column:
        start = span["start"] + F.length(v["head"])
        end = start + F.length(v["found"])
        rest = F.left(F.concat(F.right(span["found"], F.least(span["end"] - end, F.lit(AFTER))), span["after"]), F.lit(AFTER))
        rest = F.when(span["end"] - end < AFTER, rest).otherwise(F.lit(CLOSING[:AFTER]))
        return F.struct(
            start.alias("start"), end.alias("end"), v["found"].alias("found"), v["head"].alias("before"),
            rest.rlike(r"^[\"'.,;:)\]}]*\s*(\n|$)").alias("closing"),
        )

    none = F.array().cast("array<struct<start:int,end:int,found:string,before:string,closing:boolean>>")
    given = F.filter(F.transform(matches(text, CUE + VALUE), value), lambda s: (s["start"] < s["end"]) & ~s["found"].rlike(NOTHING))
    return F.when(text.rlike(CUE), given).otherwise(none)


def _apart(spans: Column, base: Column) -> Column:
    """The ``spans`` that touch none of ``base``, by start: all are sorted together and look at the last end before and the next start behind."""
    span = lambda s, own: F.struct(s["start"].alias("start"), s["end"].alias("end"), own.alias("span"))
    nothing = F.filter(F.transform(spans, lambda s: s), lambda s: F.lit(False))
    both = F.array_sort(F.concat(F.transform(spans, lambda s: span(s, s)), F.transform(base, lambda b: span(b, F.get(nothing, F.lit(0))))))
    last = F.lit(2**31 - 1)

    def kept(both: Column) -> Column:
        ends = before_each(F.transform(both, lambda s: F.when(s["span"].isNull(), s["end"]).otherwise(0)), F.lit(0), F.greatest)
        starts = before_each(F.reverse(F.transform(both, lambda s: F.when(s["span"].isNull(), s["start"]).otherwise(last))), last, F.least)
        free = lambda e, n, s, i: s["span"].isNotNull() & (F.get(e, i) <= s["start"]) & (F.get(n, F.size(both) - 1 - i) >= s["end"])
        return once(ends, lambda e: once(starts, lambda n: F.transform(F.filter(both, lambda s, i: free(e, n, s, i)), lambda s: s["span"])))

    return F.when((F.size(spans) == 0) | (F.size(base) == 0), spans).otherwise(once(both, kept))


def _outermost(spans: Column) -> Column:
    """``spans`` (kind, start, end) without repeats and without those inside a longer one."""
    wide = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("back"), s["kind"].alias("kind"))))
    reach = lambda s: F.struct((-s["back"]).alias("end"), (-s["start"]).alias("from"))

    def kept(wide: Column) -> Column:
        before = before_each(F.transform(wide, reach), F.struct(F.lit(-1).alias("end"), F.lit(0).alias("from")), F.greatest)
        new = lambda s, i: (i == 0) | (F.get(wide, i - 1) != s)
        return once(before, lambda b: F.filter(wide, lambda s, i: (F.get(b, i) <= reach(s)) & new(s, i)))

    found = F.when(F.size(spans) > 1, once(wide, kept)).otherwise(wide)
    return F.transform(found, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), (-s["back"]).alias("end")))


def votes(sort: str, span: Column) -> list[Column]:
    """One vote per labeler on a proposed span of a sort: 1 for personal, 0 against."""
    found, before = span["found"], F.lower(span["before"])
    words = "|".join(SECRET_WORDS + CONTACT_WORDS)
    known = before.rlike(rf"(^|[^a-z])({words})[^a-z]*$")
    digits = F.size(F.array_distinct(F.split(_digits(found), "")))
    if sort == "run":
        asked = [found.rlike("^[0-9a-f]+$|^[0-9A-F]+$"), known, before.rlike(r"[=:][\s\"']*$"), digits >= 5]
    elif sort == "value":
        odd = found.rlike(r"[0-9]|[a-z][A-Z]|[!@#$%^&*?~]")
        asked = [odd, before.rlike(ONLY_SECRET), before.rlike("=|[\"']$") | span["closing"], ~found.rlike(STAND_INS)]
    else:
        asked = [found.rlike(PHONE_FORM), known, ~found.rlike(OTHER_NUMBER), digits >= 3]
    return [vote.cast("int") for vote in asked]


def _shape(span: Column) -> Column:
    """Length and character mix of a span, as one of a few words."""
    found = span["found"]
    length = F.when(F.length(found) < 16, "short").when(F.length(found) < 24, "middle").otherwise("long")
    mixed = F.when(found.rlike("[A-Z]") & found.rlike("[a-z]"), "mixed").when(found.rlike("[A-Za-z]"), "plain").otherwise("number")
    return F.concat_ws(" ", length, mixed)


def reliabilities(patterns: list[Row], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """The chance that a span with given votes is personal, for every vote pattern.

    Expectation-maximisation over two hidden classes in which the labelers err
    independently. It starts from labelers that are right four times in five,
    a guess that a few spans change little.
    """
    width, start = len(LABELERS), (0.2, 0.8)
    counts = defaultdict(float)
    for row in patterns:
        counts[tuple(row["votes"])] += row["n"]
    share, rates = 0.5, [[rate] * width for rate in start]

    def posterior(vote: tuple[int, ...]) -> float:
        odds = math.log(share / (1 - share))
        for v, no, yes in zip(vote, *rates):
            odds += math.log(yes / no) if v else math.log((1 - yes) / (1 - no))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))

    for _ in range(rounds if counts else 0):
        belief = {vote: posterior(vote) for vote in counts}
        total = sum(counts.values())
        for side in (0, 1):
            weight = {v: n * (belief[v] if side else 1 - belief[v]) for v, n in counts.items()}
            rates[side] = [(sum(w for v, w in weight.items() if v[k]) + PRIOR * start[side]) / (sum(weight.values()) + PRIOR) for k in range(width)]
        share = (sum(n * belief[v] for v, n in counts.items()) + PRIOR) / (total + 2 * PRIOR)
    return {vote: posterior(vote) for vote in product((0, 1), repeat=width)}


def classifier(patterns: list[Row]) -> dict[str, float]:
    """The chance of being personal by votes and shape together.

    The estimated labels give each shape's odds; a shape seen a few times keeps close to even odds.
    """
    belief = reliabilities(patterns)
    shapes = defaultdict(lambda: [1.0, 1.0])
    for row in patterns:
        p = belief[tuple(row["votes"])]
        shapes[row["shape"]][0] += row["n"] * p
        shapes[row["shape"]][1] += row["n"] * (1 - p)
    yes, no = (sum(s[k] for s in shapes.values()) or 1.0 for k in (0, 1))
    out = {}
    for (vote, p), (shape, (a, b)) in product(belief.items(), shapes.items()):
        odds = math.log(p / (1 - p)) + math.log(a / yes / (b / no))
        out[f"{''.join(map(str, vote))} {shape}"] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return out


def proposals(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``base`` (the well-formed spans) and ``proposed`` (other spans, with votes and shape) of every document."""
    text = F.coalesce(F.col("text"), F.lit(""))
    needs = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9]", "phone": r"\+[0-9]"}
    found = [_find(text, k, p, needs[k]).alias(f"_{k}") for k, p in zip(KINDS, (EMAIL, IP, CARD, PHONE))]
    wide = {"run": _find(text, "run", RUN, "[0-9]"), "value": _values(text), "number": _find(text, "number", NUMBER, "[0-9]")}
    rows = docs.select("doc_id", *found, *[column.alias(f"_{sort}") for sort, column in wide.items()])
    spans = lambda kind, column: F.transform(column, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    base = F.concat(*[spans(k, F.col(f"_{k}")) for k in KINDS])
    rows = rows.select("doc_id", base.alias("base"), *[f"_{sort}" for sort in SORTS])

    def marked(sort: str, kind: str) -> Column:
        return F.transform(
            _apart(F.col(f"_{sort}"), F.col("base")),
            lambda s: F.struct(
                F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
                F.lit(sort).alias("sort"), F.array(*votes(sort, s)).alias("votes"), _shape(s).alias("shape"),
            ),
        )

    return rows.select("doc_id", "base", F.concat(*[marked(*pair) for pair in SORTS.items()]).alias("proposed"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``base`` and ``more`` for every document: arrays of (kind, start, end), in characters, end exclusive.

    ``base`` has the well-formed e-mails, IP addresses, card and phone numbers,
    by kind and then start. ``more`` has the proposed spans that the classifier
    is sure of and that touch no base span, of kind ``secret`` or ``contact``;
    of spans within each other only the longest.

    A null or empty text has no spans. Equal rows all come back. An empty table
    gives an empty result; other columns are ignored. The spans are staged
    under the shared checkpoint folder, so texts are searched once.
    """
    found, _ = stage(proposals(docs), "personal-data")
    each = found.select(F.explode("proposed").alias("s")).groupBy("s.sort", "s.votes", "s.shape").agg(F.count(F.lit(1)).alias("n"))
    # At most one row per sort and pattern of votes and shape.
    patterns = each.collect()
    sure = sorted(f"{sort} {k}" for sort in SORTS for k, p in classifier([r for r in patterns if r["sort"] == sort]).items() if p >= SURE)
    known = lambda s: F.concat_ws(" ", s["sort"], F.array_join(s["votes"].cast("array<string>"), ""), s["shape"]).isin(sure)
    more = _outermost(F.transform(F.filter("proposed", known), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))))
    return found.select("doc_id", "base", more.cast("array<struct<kind:string,start:int,end:int>>").alias("more"))


def written(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
