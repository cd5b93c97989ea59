"""Secrets in texts: passwords, access keys and tokens, found by regular expressions behind a trigram index.

Each rule's expression is turned into the trigrams that every match must hold: a list of alternatives, each a set of
trigrams. The index has, for every text and every trigram that some rule asks for, one posting if the lower-cased text
holds it. Intersecting the postings of an alternative gives the texts in which a match is possible, and only there does
the expression run. A rule with an alternative that has no trigram runs on all texts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import product
from re import _constants as op, _parser as regex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetkit.llm.tables import fresh, read, staged

MOST_ALTERNATIVES = 64      # beyond these a part of an expression counts as unknown text
MOST_TRIGRAMS = 62          # of one alternative: each has a bit of a number


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Matches in which ``group`` has fewer than ``least`` characters are dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = [
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("address", r"[a-z]+://[^\s:/@]+:[^\s:/@]+@"),
]

SPANS = "array<struct<start: int, order: int, end: int>>"
BLOCK = 128                 # matches counted at once
GAP = "\0"                  # unknown text, between two known parts


def _texts(parsed) -> list[str]:
    """What a parsed expression can match: known characters, with a gap for everything that is not spelt out."""
    found = [""]
    for kind, value in parsed:
        if kind is op.LITERAL:
            options = [chr(value).lower()]
        elif kind is op.SUBPATTERN:
            options = _texts(value[3])
        elif kind is op.BRANCH:
            options = [t for branch in value[1] for t in _texts(branch)]
        elif kind is op.IN and all(k is op.LITERAL for k, _ in value):
            options = [chr(c).lower() for _, c in value]
        elif kind is op.MAX_REPEAT and value[1] == 1 and all(k is op.LITERAL for k, _ in value[2]):
            options = ["", *_texts(value[2])]
        elif kind is op.MAX_REPEAT and value[0]:
            options = [t + GAP for t in _texts(value[2])]
        else:
            options = [GAP]
        if len(found) * len(set(options)) > MOST_ALTERNATIVES:
            options = [GAP]
        found = [a + b for a, b in product(found, sorted(set(options)))]
    return found


def mandatory_trigrams(pattern: str) -> list[frozenset[str]]:
    """Alternatives of which every match of ``pattern`` satisfies one: it holds all trigrams of that set, lower-cased.

    The trigrams cover each known part of a match; overlapping ones beyond that would tell little more."""
    def cover(part: str) -> set[str]:
        return {part[min(i, len(part) - 3):][:3] for i in range(0, len(part), 3)} if len(part) > 2 else set()

    sets = {frozenset().union(*map(cover, text.split(GAP))) for text in _texts(regex.parse(pattern))}
    sets = {frozenset(sorted(s)[:MOST_TRIGRAMS]) for s in sets}
    return sorted((s for s in sets if not any(other < s for other in sets)), key=sorted)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, also where ``use`` has it inside a function over an array."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def trigram_postings(rows: DataFrame, key: str, text: str, trigrams: list[str]) -> DataFrame:
    """(trigram, key): one row for each of the ``trigrams`` that a row's lower-cased text holds."""
    held = _once(F.lower(text), lambda low: F.filter(F.array(*map(F.lit, trigrams)), lambda t: F.contains(low, t)))
    return rows.select(F.explode(held).alias("trigram"), key)


def _candidates(rows: DataFrame, key: str, text: str, wanted: dict[str, list[frozenset[str]]]) -> DataFrame:
    """(key, kinds): the kinds of which a row's text may hold a match."""
    terms = [(kind, i, trigram, 1 << bit, (1 << len(alternative)) - 1) for kind, alternatives in wanted.items()
             for i, alternative in enumerate(alternatives) for bit, trigram in enumerate(sorted(alternative))]
    terms = rows.sparkSession.createDataFrame(terms, "kind string, alternative int, trigram string, bit long, all long")
    postings = trigram_postings(rows, key, text, sorted({t for a in wanted.values() for s in a for t in s}))
    met = postings.join(F.broadcast(terms), "trigram").groupBy(key, "kind", "alternative", "all").agg(
        F.bit_or("bit").alias("met")).filter("met = all")
    return met.groupBy(key).agg(F.collect_set("kind").alias("kinds"))


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """Where the rule matches, as structs (start, order, end) in characters."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("before"), F.regexp_extract_all(text, pattern, 0).alias("match"),
                         F.regexp_extract_all(text, pattern, rule.group).alias("value"))

    def add(seen: Column, part: Column) -> Column:
        start = seen["at"] + F.length(part["before"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(F.length(part["value"]) >= rule.least, F.array_append(
            seen["spans"], span)).otherwise(seen["spans"]).alias("spans"))

    def shift(seen: Column, block: Column) -> Column:
        moved = F.transform(block["spans"], lambda s: F.struct(
            (seen["at"] + s["start"]).alias("start"), s["order"].alias("order"), (seen["at"] + s["end"]).alias("end")))
        return F.struct((seen["at"] + block["at"]).alias("at"), F.array_append(seen["spans"], moved).alias("spans"))

    # Appending copies an array, so positions are counted in blocks first: time follows the number of matches.
    blocks = _once(parts, lambda whole: F.transform(F.sequence(F.lit(0), F.floor((F.size(whole) - 1) / BLOCK).cast("int")),
                                                    lambda i: F.slice(whole, i * BLOCK + 1, BLOCK)))
    counted = F.transform(blocks, lambda block: F.aggregate(
        block, F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans")), add))
    return F.aggregate(counted, F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("spans")), shift,
                       lambda seen: F.flatten(seen["spans"]))


def secret_spans(docs: DataFrame, text: str = "text", rules: list[Rule] = RULES, name: str = "secrets") -> DataFrame:
    """``docs`` with a last column ``name``: the secrets in each text as structs (start, end, kind), in characters from 0
    with the end exclusive, by start and then by the order of ``rules``.

    Matches of one rule do not overlap, those of different rules may. A null or empty text has none. Repeated rows each
    keep theirs.
    """
    key, kinds = fresh("key"), fresh("kinds")
    wanted = {r.kind: mandatory_trigrams(r.pattern) for r in rules}
    wanted = {kind: alternatives for kind, alternatives in wanted.items() if all(alternatives)}
    # A hash of the whole row: only rows that are equal throughout share an entry of the index.
    rows = docs.withColumn(key, F.xxhash64(*[F.col(f"`{c}`") for c, kind in docs.dtypes if "map<" not in kind]))
    if wanted:
        found = staged(_candidates(rows.filter(F.length(text) > 0), key, text, wanted))
        rows = rows.join(found.withColumnRenamed("kinds", kinds), key, "left")
    spans = []
    for order, rule in enumerate(rules):
        possible = F.array_contains(kinds, rule.kind) if rule.kind in wanted else F.length(text) > 0
        spans.append(F.when(possible & F.rlike(text, F.lit(rule.pattern)), _spans(F.col(text), rule, order)).otherwise(F.array().cast(SPANS)))
    names = F.array(*[F.lit(r.kind) for r in rules])
    listed = F.transform(F.array_sort(F.concat(*spans)), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), F.get(names, s["order"]).alias("kind")))
    return rows.select(*[F.col(f"`{c}`") for c in docs.columns if c != name], listed.alias(name))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: how many assignments, access keys and hexadecimal keys, and where all of them are."""
    base = ["assign", "access", "hex"]
    found = secret_spans(read(spark, root, "documents").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, base), F.sha2(listed(F.filter("secrets", lambda s: s["kind"].isin(base))), 256).alias(
        "base_sha256"), listed(F.col("secrets")).alias("spans"))
