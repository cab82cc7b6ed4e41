"""Scanning texts for secrets with a trigram index in front of the patterns.

What a pattern must contain is turned into a Boolean query over trigrams: alternatives, each a set
of trigrams that all occur. An inverted index lists the texts with each of these trigrams, and
intersecting the lists leaves the texts on which a pattern is worth running. Patterns without any
mandatory trigram run on every text.
"""

from __future__ import annotations

import re._constants as kinds
import re._parser as patterns
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: More alternatives than this say too little to be looked up.
MOST_ALTERNATIVES = 64


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: its pattern, and how long the given group of a match must be."""

    kind: str
    pattern: str
    group: int = 0
    least_length: int = 1


RULES = [
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", least_length=20),
    # Shorter runs of hexadecimal digits are most of ordinary text, so the length is in the pattern.
    SecretRule("hex", r"[0-9a-f]{24,}"),
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    SecretRule("hosting_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
]


def _strings(part: tuple) -> set[str] | None:
    """All strings that one element of a parsed pattern can match, or None if they are too many."""
    kind, value = part
    if kind is kinds.LITERAL:
        return {chr(value)}
    if kind is kinds.IN and all(item is kinds.LITERAL for item, _ in value):
        return {chr(char) for _, char in value}
    if kind is kinds.SUBPATTERN:
        return _sequence_strings(value[3])
    if kind is kinds.BRANCH:
        branches = [_sequence_strings(branch) for branch in value[1]]
        return None if None in branches else set().union(*branches)
    if kind is kinds.MAX_REPEAT and value[1] == 1:
        inner = _sequence_strings(value[2])
        return None if inner is None else inner | ({""} if value[0] == 0 else set())
    return None


def _sequence_strings(parts: Sequence[tuple]) -> set[str] | None:
    found = {""}
    for part in parts:
        own = _strings(part)
        if own is None or len(own) * len(found) > MOST_ALTERNATIVES:
            return None
        found = {a + b for a, b in product(found, own)}
    return found


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams; a match has all of at least one set. Empty: nothing is mandatory.

    Neighbouring elements with few strings are joined; each such stretch demands the trigrams of
    one of its strings.
    """
    query = [frozenset()]
    stretch = {""}

    def demand(strings: set[str]) -> None:
        nonlocal query
        sets = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in map(str.lower, strings)}
        combined = {a | b for a, b in product(query, sets)}
        if frozenset() not in sets and len(combined) <= MOST_ALTERNATIVES:
            query = [a for a in combined if not any(b < a for b in combined)]

    for part in patterns.parse(pattern):
        own = _strings(part)
        if own is not None and len(own) * len(stretch) <= MOST_ALTERNATIVES:
            stretch = {a + b for a, b in product(stretch, own)}
        else:
            demand(stretch)
            stretch = {""} if own is None else own
    demand(stretch)
    return [] if query == [frozenset()] else sorted(query, key=sorted)


def candidate_rules(texts: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """``key, candidates``: the kinds whose trigram query a text fulfils, from texts ``key, text``.

    Kinds without mandatory trigrams are not listed, nor are texts that fulfil no query.
    """
    terms = [
        (gram, rule.kind, number, len(alternative))
        for rule in rules
        for number, alternative in enumerate(trigram_query(rule.pattern))
        for gram in sorted(alternative)
    ]
    if not terms:
        return texts.select("key", F.array().cast("array<string>").alias("candidates")).limit(0)
    lower = texts.select("key", F.lower("text").alias("text"))
    grams = sorted({gram for gram, *_ in terms})
    present = F.array_compact(F.array(*[F.when(F.contains("text", F.lit(gram)), gram) for gram in grams]))
    postings = lower.select("key", F.explode(present).alias("gram"))
    # The terms come from the rules alone, a few dozen rows.
    query = F.broadcast(texts.sparkSession.createDataFrame(terms, "gram string, kind string, number int, needed int"))
    met = postings.join(query, "gram").groupBy("key", "kind", "number", "needed").agg(F.count_distinct("gram").alias("n"))
    return met.where("n = needed").groupBy("key").agg(F.collect_set("kind").alias("candidates"))


def _matches(text: Column, rule: SecretRule) -> Column:
    """Spans ``start, end`` (code points, end exclusive) of the rule's matches that are long enough.

    The text between the matches and the matches themselves, laid end to end, give the positions.
    """
    pattern = F.lit(rule.pattern)
    found = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), lambda gap: F.char_length(gap)).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), lambda match: F.char_length(match)).alias("size"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), lambda part: F.char_length(part)).alias("part"),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(state: Column, match: Column) -> Column:
        begin = state["at"] + match["gap"]
        span = F.struct(begin.alias("start"), (begin + match["size"]).alias("end"))
        long_enough = match["part"] >= rule.least_length
        spans = F.when(long_enough, F.array_append(state["spans"], span)).otherwise(state["spans"])
        return F.struct((begin + F.coalesce(match["size"], F.lit(0))).alias("at"), spans.alias("spans"))

    return F.aggregate(found, start, step)["spans"]


def _ranked_spans(text: Column, rule: SecretRule, rank: int) -> Column:
    """The rule's spans with its rank and kind, on texts that the index or the lack of trigrams allows."""
    listed = F.array_contains("candidates", rule.kind) if trigram_query(rule.pattern) else F.lit(True)

    def named(span: Column) -> Column:
        kind = F.lit(rule.kind).alias("kind")
        return F.struct(span["start"].alias("start"), F.lit(rank).alias("rank"), span["end"].alias("end"), kind)

    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    return F.when(listed & F.rlike(text, F.lit(rule.pattern)), F.transform(_matches(text, rule), named)).otherwise(none)


def _scanned(documents: DataFrame, rules: Sequence[SecretRule], id_col: str, text_col: str) -> DataFrame:
    """``row``, a document with whatever columns it has, and its ``spans``."""
    # The hash only pairs a text with its own index entries; if two texts shared one, patterns would
    # run for nothing, not be missed.
    keyed = documents.select(F.struct("*").alias("row"), F.xxhash64(id_col, text_col).alias("key"))
    text = F.coalesce(F.col("row")[text_col], F.lit(""))
    joined = keyed.join(candidate_rules(keyed.select("key", text.alias("text")), rules), "key", "left")
    spans = [_ranked_spans(text, rule, rank) for rank, rule in enumerate(rules)]
    return joined.select("row", F.array_sort(F.concat(*spans)).alias("spans"))


def find_secrets(
    documents: DataFrame, rules: Sequence[SecretRule] = tuple(RULES), id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """All documents with ``secrets``: spans ``start, rank, end, kind`` by start, then order of rules.

    The other columns stay as they are; one that is named ``secrets`` is replaced. Matches of one kind do
    not overlap, those of different kinds may. Null and empty texts have none. Every row is scanned by
    itself, repeated ones alike.
    """
    others = [F.col("row")[name].alias(name) for name in documents.columns if name != "secrets"]
    return _scanned(documents, rules, id_col, text_col).select(*others, F.col("spans").alias("secrets"))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_secrets(documents: DataFrame, mask: str = "[secret]", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with every secret in their texts replaced by ``mask``; overlapping ones by one.

    All other columns stay, whatever their names, and so do null texts. Repeated rows are masked alike.
    """
    text = F.col("row")[text_col]
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        hidden = F.when((span["start"] >= state["at"]), F.concat(state["text"], gap, F.lit(mask))).otherwise(state["text"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), hidden.alias("text"))

    def finish(state: Column) -> Column:
        return F.concat(state["text"], F.substring(text, state["at"] + 1, F.char_length(text)))

    masked = F.when(F.size("spans") > 0, F.aggregate("spans", start, step, finish)).otherwise(text)
    found = _scanned(documents, RULES, id_col, text_col)
    return found.select(*[(masked if name == text_col else F.col("row")[name]).alias(name) for name in documents.columns])
