"""Find personal data: e-mail and IP addresses, card and phone numbers.

Strict patterns give base spans, which always stay.  Looser patterns propose
more: spelled-out e-mail addresses, phone numbers without a country code, shorter card numbers, IPv6
addresses.  Three labelers vote on every proposal and every base span: its form, lists
of known values (top-level domains, card issuers, private networks) and words just
before it.  Expectation-maximisation over the counts of vote patterns estimates how reliable
each labeler is.  The resulting chances train a naive Bayes classifier on the span's looks, which
decides about the proposals.

Positions are code points, ends exclusive.  A NULL text has no spans.
Every row gives one row, repeated rows included.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sokoni.llm.common import staged

KINDS = ("email", "ip", "card", "phone")
# The possessive forms match what plain repetition would, in time that grows with the text's length.
STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]++\x20?[(\[]at[)\]]\x20?[a-z0-9-]++(?:(?:\.|\x20?[(\[]dot[)\]]\x20?)[a-z0-9-]++)++",
    "ip": r"(?i)(?<![0-9a-f:])(?:[0-9a-f]{1,4}:){7}[0-9a-f]{1,4}(?![0-9a-f:])",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?[0-9]){12,14}+(?![\x20-]?[0-9])",
    "phone": r"(?<![0-9+).-])(?:\([0-9]{2,4}\)\x20?|0[0-9]{2,3}[\x20-])[0-9]{3}[\x20-][0-9]{3,4}(?![0-9-])",
}
# A text without this cannot match.
HINT = {"email": r"@|[(\[](?i:at)[)\]]", "ip": r"[0-9]\.[0-9]|:[0-9a-fA-F]{1,4}:", "card": r"[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]|[0-9][\x20-][0-9]{3}"}
PART = "(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# Values that speak for a kind: common top-level domains, public first numbers of an address, issuers' first digits, area codes.
KNOWN = {
    "email": r"(?i)(?:com|org|net|edu|gov|io|info|de|fr|es|uk|ke)$",
    "ip": r"^(?!0|10\.|127\.|192\.168\.)",
    "card": r"^(?:4|5[1-5]|3[47]|6011|35|2[2-7])",
    "phone": r"^(?:\+|\(?0?[1-9])",
}
# Words before a span that speak for its kind, and words that speak against any.
FOR = {"email": r"(?i)mail|contact|write", "ip": r"(?i)\bip\b|address|host|server|from", "card": r"(?i)card|visa|master|pay",
       "phone": r"(?i)phone|tel|call|mobile|fax|contact"}
AGAINST = r"(?i)version|isbn|order|invoice|serial|chapter|section|token|sha"
BEFORE = 24  # characters looked at before a span

SPAN = "struct<kind:int,start:int,end:int,base:boolean,votes:array<int>,looks:array<string>>"
PLACED = f"struct<start:int,more:boolean,span:{SPAN}>"
BLOCK = 64  # results gathered at a time


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def valid(kind: str, match: Column) -> Column:
    """Whether a match of the strict pattern is a base span."""
    if kind == "ip":
        return match.rlike(rf"^0*{PART}(?:\.0*{PART}){{3}}$")
    if kind == "card":
        return F.length(digits(match)).between(16, 19) & F.call_function("luhn_check", digits(match))
    if kind == "phone":
        return F.length(digits(match)).between(8, 15)
    return F.lit(True)


def scanned(items: Column, out: str, state: dict[str, Column], step: Callable[[Column, Column], dict[str, Column]],
            result: Callable[[Column, Column], Column]) -> Column:
    """``result`` (of type ``out``) of each item and the ``state`` before it, which ``step`` moves on.

    Appending copies an array, so a first pass keeps only the state before each block of items and a second one
    gathers each block's results: the time stays near linear in the number of items.
    """
    def states(values: dict[str, Column]) -> list[Column]:
        return [v.alias(k) for k, v in values.items()]

    def places(first: Column) -> Column:
        return F.filter(F.sequence(first, first + BLOCK - 1), lambda i: i < F.size(items))

    def results(before: Column, first: Column) -> Column:
        return F.aggregate(places(first), F.struct(*states({k: before[k] for k in state}), F.array().cast(f"array<{out}>").alias("out")), lambda a, i: F.struct(
            *states(step(a, F.get(items, i))), F.array_append(a["out"], result(a, F.get(items, i))).alias("out")))["out"]

    firsts = F.sequence(F.lit(0), F.size(items), F.lit(BLOCK))
    before = F.aggregate(firsts, F.array(F.struct(*states(state))), lambda done, first: F.array_append(done, F.aggregate(
        places(first), F.element_at(done, -1), lambda a, i: F.struct(*states(step(a, F.get(items, i)))))))
    return F.flatten(F.transform(F.array(before), lambda done: F.transform(firsts, lambda first, k: results(F.get(done, k), first)))[0])


def located(text: Column, pattern: str) -> Column:
    """All matches with their start and the characters before them, from the matches and the gaps between them."""
    found, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    both = F.arrays_zip(found.alias("match"), F.slice(gaps, F.lit(1), F.size(found)).alias("gap"))
    return F.transform(F.array(both), lambda pairs: scanned(
        pairs, "struct<start:int,match:string,before:string>", {"at": F.lit(0), "tail": F.lit("")},
        lambda a, x: {"at": a["at"] + F.length(x["gap"]) + F.length(x["match"]),
                      "tail": F.right(F.concat(a["tail"], x["gap"], x["match"]), F.lit(BEFORE))},
        lambda a, x: F.struct((a["at"] + F.length(x["gap"])).alias("start"), x["match"].alias("match"),
                              F.right(F.concat(a["tail"], x["gap"]), F.lit(BEFORE)).alias("before"))))[0]


def described(kind: str, x: Column, base: bool) -> Column:
    """A span with the labelers' votes (1 for, -1 against, 0 none) and the classifier's view of it."""
    match, before = x["match"], x["before"]
    checked = {"card": F.when(F.call_function("luhn_check", digits(match)), 1).otherwise(-1), "email": F.lit(1 if base else 0)}
    form = checked.get(kind, F.when(F.length(digits(match)).between(7, 15), 1).otherwise(0))
    known = F.when(match.rlike(KNOWN[kind]), 1).otherwise(-1)
    context = F.when(before.rlike(AGAINST), -1).when(before.rlike(FOR[kind]), 1).otherwise(0)
    looks = F.array(F.length(digits(match)).cast("string"), F.regexp_replace(F.regexp_replace(match, "[0-9A-Za-z]+", "x"), "(.{12}).*", "$1"),
                    F.when(before.rlike(r"[A-Za-z0-9]$"), "joined").otherwise("apart"))
    return F.struct(F.lit(KINDS.index(kind)).alias("kind"), x["start"].alias("start"), (x["start"] + F.length(match)).alias("end"),
                    F.lit(base).alias("base"), F.array(form, known, context).alias("votes"), looks.alias("looks"))


def spans_of(kind: str, text: Column, base: bool) -> Column:
    """A kind's base spans, or its looser proposals."""
    found = located(text, (STRICT if base else LOOSE)[kind])
    if base:
        found = F.filter(found, lambda x: valid(kind, x["match"]))
    return F.when(text.rlike(HINT[kind]), F.transform(found, lambda x: described(kind, x, base))).otherwise(F.array().cast(f"array<{SPAN}>"))


def apart(spans: Column) -> Column:
    """The spans without proposals that touch a base span, ordered by start.

    One pass from the end finds proposals that reach into the next base span, one from the start those
    that begin within an earlier one.
    """
    def passed(spans: Column, first: int, edge: Callable[[Column, Column], Column], free: Callable[[Column, Column], Column]) -> Column:
        flagged = F.transform(F.array(spans), lambda items: scanned(
            items, f"struct<free:boolean,span:{PLACED}>", {"edge": F.lit(first)},
            lambda a, x: {"edge": F.when(x["span"]["base"], edge(a["edge"], x)).otherwise(a["edge"])},
            lambda a, x: F.struct((x["span"]["base"] | free(a["edge"], x)).alias("free"), x.alias("span"))))[0]
        return F.transform(F.filter(flagged, lambda x: x["free"]), lambda x: x["span"])

    placed = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), (~s["base"]).alias("more"), s.alias("span"))))
    behind = passed(F.reverse(placed), 2**31 - 1, lambda edge, x: x["start"], lambda edge, x: x["span"]["end"] <= edge)
    before = passed(F.reverse(behind), 0, lambda edge, x: F.greatest(edge, x["span"]["end"]), lambda edge, x: edge <= x["start"])
    return F.transform(before, lambda x: x["span"])


def proposed_spans(text: Column) -> Column:
    """Base spans of every kind and the looser proposals that touch none of them."""
    every = F.array(F.concat(*[spans_of(k, text, base) for base in (True, False) for k in KINDS]))
    mixed = F.transform(every, lambda spans: F.when(F.exists(spans, lambda s: s["base"]) & F.exists(spans, lambda s: ~s["base"]), apart(spans)).otherwise(spans))
    return mixed[0]


def vote_chances(patterns: dict[tuple[int, tuple[int, ...]], int], rounds: int = 50) -> dict[tuple[int, tuple[int, ...]], float]:
    """The chance that spans with a (kind, votes) pattern are real, by expectation-maximisation.

    Each labeler has, for each kind, its own chances of each vote on real and on false spans.
    """
    chance = {p: 1 / (1 + math.exp(-sum(p[1]))) for p in patterns}
    for _ in range(rounds):
        share, cast = defaultdict(lambda: [1.0, 1.0]), defaultdict(lambda: [1.0, 1.0])
        for (kind, votes), n in patterns.items():
            for real, weight in enumerate((1 - chance[kind, votes], chance[kind, votes])):
                share[kind][real] += n * weight
                for labeler, vote in enumerate(votes):
                    cast[kind, labeler, vote][real] += n * weight
        for kind, votes in patterns:
            odds = math.log(share[kind][1] / share[kind][0])
            for labeler, vote in enumerate(votes):
                voted = cast[kind, labeler, vote]
                odds += math.log(voted[1] / (share[kind][1] + 2)) - math.log(voted[0] / (share[kind][0] + 2))
            chance[kind, votes] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return chance


def lookup(values: dict[str, float]) -> Column:
    return F.create_map(*[F.lit(x) for pair in sorted(values.items()) for x in pair]) if values else F.create_map().cast("map<string,double>")


def find_personal_data(docs: DataFrame, threshold: float = 0.9) -> DataFrame:
    """doc_id and spans (kind, start, end, base, ordered by kind and start) of every row of ``docs``.

    Proposals stay if the classifier gives them a chance of at least ``threshold``.
    """
    text = F.coalesce("text", F.lit(""))
    proposed = staged(docs.select("doc_id", proposed_spans(text).alias("spans")), "personal_data")
    spans = proposed.select(F.inline("spans"))
    # Every kind has at most 27 vote patterns.
    votes = {(r["kind"], tuple(r["votes"])): r["n"] for r in spans.groupBy("kind", "votes").agg(F.count("*").alias("n")).collect()}
    real = vote_chances(votes)
    shares = {k: (1 + sum(n * real[v] for v, n in votes.items() if v[0] == k)) / (2 + sum(n for v, n in votes.items() if v[0] == k))
              for k in range(len(KINDS))}
    chances = lookup({f"{kind}:{','.join(map(str, v))}": p for (kind, v), p in real.items()})
    seen = spans.select("kind", F.element_at(chances, F.concat_ws(":", "kind", F.array_join(F.col("votes").cast("array<string>"), ","))).alias("p"),
                        F.posexplode("looks").alias("view", "look"))
    # A row for each kind, view and look; looks are a digit count, up to 12 marks, or one of two words.
    counted = seen.groupBy("kind", "view", "look").agg(F.sum("p").alias("real"), F.sum(1 - F.col("p")).alias("false"))
    share = {str(k): p for k, p in shares.items()}
    mine = F.element_at(lookup(share), F.col("kind").cast("string"))
    odds = counted.select("kind", "view", "look", (F.log((F.col("real") + mine) / (F.col("false") + 1 - mine)) - F.log(mine / (1 - mine))).alias("odds"))
    table = lookup({f"{r['kind']}:{r['view']}:{r['look']}": r["odds"] for r in odds.where("abs(odds) > 0.01").collect()})
    priors = lookup({k: math.log(p / (1 - p)) for k, p in share.items()})

    def score(s: Column) -> Column:
        views = F.transform(s["looks"], lambda look, i: F.coalesce(F.element_at(table, F.concat_ws(":", s["kind"], i, look)), F.lit(0.0)))
        return F.aggregate(views, F.element_at(priors, s["kind"].cast("string")), lambda a, x: a + x)

    kept = F.filter("spans", lambda s: s["base"] | (score(s) >= math.log(threshold / (1 - threshold))))
    names = F.array(*map(F.lit, KINDS))
    return proposed.select("doc_id", F.transform(F.array_sort(kept), lambda s: F.struct(
        F.get(names, s["kind"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["base"].alias("base"))).alias("spans"))


def span_report(found: DataFrame) -> DataFrame:
    """Counts of base spans by kind, a digest of them, and all spans as text."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("spans", lambda s: s["base"])
    kinds = F.transform(base, lambda s: s["kind"])
    counts = [F.size(F.array_remove(kinds, k)) for k in KINDS]
    counts = [(F.size(kinds) - n).cast("long").alias(f"n_{k}") for k, n in zip(KINDS, counts)]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
