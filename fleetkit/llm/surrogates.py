"""Replacing personal data by surrogates of the same kind.

Mentions are found in whole texts. Mentions that only differ in writing (an address in capitals, a number with other
punctuation) are one entity, and an entity has one keyed surrogate in all documents, so who is who stays readable while
nobody is. Names are detected after titles, and then replaced wherever the document has them. A surrogate has the kind,
script, length and punctuation of what it replaces, and a given name keeps the gender that its titles tell. Surrogates are checked against each other and against all real values of their kind; those that
collide are drawn anew until every entity has its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from ipaddress import IPv6Address
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetkit.llm.tables import fresh, read, staged

KEY = b"surrogates"     # give a secret one for texts that leave the house
MOST_ATTEMPTS = 100

#: Titles before names, by the gender they tell.
TITLES = {
    "male": ["Mr", "Herr", "Monsieur", "Señor", "Sr", "Господин"],
    "female": ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Госпожа"],
    "any": ["Dr", "Prof"],
}
_GENDER = {title: gender for gender, titles in TITLES.items() for title in titles}
_NAME = re.compile(r"\b(%s)\b\.? ((?:[^\W\d_a-z][^\W\d_]+(?:[ -](?=[^\W\d_a-zß-ÿа-я]))?){1,3})" % "|".join(_GENDER))
_EMAIL = re.compile(r"(?<![\w.%+-])[\w.%+-]+@[\w-]+(?:\.[\w-]+)*\.[^\W\d_]{2,}")
_NUMBERS = {
    "secret": re.compile(r"\b(?:AKIA[0-9A-Z]{16}\b|(?i:password|passwd|token|secret|api_?key)\s{0,2}[=:]\s{0,2}[\"']?([^\s\"']{6,}))"),
    "address": re.compile(r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\d|\.\d)"),
    "card": re.compile(r"(?<![\w+.])[3-6]\d{3}[ -]?(?:\d{4}[ -]?){2}\d{1,7}(?!\w)"),
    "social security": re.compile(r"(?<![\w+.-])(?!000|666|9)\d{3}(?:-(?!00)\d\d-| (?!00)\d\d )(?!0000)\d{4}(?![\w-])"),
    "phone": re.compile(r"(?<![\w+.])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{2,4})(?:[ .-]?\d{2,4}){2,3}"
                        r"|(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4})(?!\w)"),
}
#: Mastercard numbers from 2221 to 2720 and American Express ones in groups of 4, 6 and 5, if their check digit is right.
_CHECKED_CARD = re.compile(r"(?<![\w+.])(?:2(?:22[1-9]|2[3-9]\d|[3-6]\d\d|7[01]\d|720)(?:[ -]?\d{4}){3}"
                           r"|3[47]\d\d[ -]?\d{6}[ -]?\d{5})(?!\w)")
_COLONS = re.compile(r"(?<![\w:.])[\da-fA-F]{0,4}:[\da-fA-F]{0,4}:[\da-fA-F:]*(?:(?:\.\d{1,3}){3})?(?![\w:])")
_DIGIT = re.compile(r"\d")
DIGITS = ("card", "phone", "social security")      # kinds that are the same number with any punctuation
_WORD = re.compile(r"[^\W\d_]+")

#: Consonants and vowels that names are made of, and how male and female given names end.
SYLLABLES = {"latin": ("bdfgklmnprstv", "aeiou", "o", "a"), "cyrillic": ("бвгдклмнпрст", "аеиоу", "н", "а")}


class Mention(NamedTuple):
    low: int
    high: int
    kind: str
    value: str          # alike for all ways to write the entity
    gender: str = ""    # of a given name, if its title tells


def _ipv6(written: str) -> str | None:
    """The shortest way to write an IPv6 address; None for other text with colons, such as times and C++ names."""
    if not _DIGIT.search(written) and written.count(":") < 3:
        return None
    try:
        return str(IPv6Address(written))
    except ValueError:
        return None


def mentions(text: str) -> list[Mention]:
    """Personal data in ``text``, in order and without overlaps; of two that overlap the earlier, then longer one."""
    found = []
    if "@" in text:
        found += [Mention(m.start(), m.end(), "email", m[0].lower()) for m in _EMAIL.finditer(text)]
    if _DIGIT.search(text):
        for kind, pattern in _NUMBERS.items():
            for m in pattern.finditer(text):
                low, high = m.span(1) if m.lastindex else m.span()
                value = re.sub(r"\D", "", m[0]) if kind in DIGITS else text[low:high]
                found.append(Mention(low, high, kind, value))
        for m in _CHECKED_CARD.finditer(text):
            if _luhn(value := re.sub(r"\D", "", m[0])) == 0:
                found.append(Mention(*m.span(), "card", value))
    if ":" in text:
        for m in _COLONS.finditer(text):
            tail = 1 if m[0].endswith(":") and not m[0].endswith("::") else 0      # a colon after the address
            if value := _ipv6(m[0][:len(m[0]) - tail]):
                found.append(Mention(m.start(), m.end() - tail, "ipv6", value))
    genders: dict[str, set[str]] = {}
    for m in _NAME.finditer(text):
        words = _WORD.findall(m[2])
        for i, word in enumerate(words):
            told = _GENDER[m[1]] if i < len(words) - 1 else "any"
            genders.setdefault(word.lower(), set()).update({told} - {"any"})
    if genders:
        for m in _WORD.finditer(text):
            if m[0][0].isupper() and (value := m[0].lower()) in genders:
                told = genders[value]
                found.append(Mention(*m.span(), "name", value, "both" if len(told) > 1 else "".join(told)))
    kept: list[Mention] = []
    for mention in sorted(found, key=lambda m: (m.low, -m.high)):
        if not kept or mention.low >= kept[-1].high:
            kept.append(mention)
    return kept


def _luhn(digits: str) -> int:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10


def surrogate(kind: str, value: str, attempt: int = 0, gender: str = "", key: bytes = KEY) -> str:
    """The keyed replacement of an entity; other attempts give other ones. ``gender`` only shapes how a name ends."""
    def stream() -> Iterator[int]:
        block = 0
        while True:
            yield from blake2b(f"{kind}\0{value}\0{attempt}\0{block}".encode(), key=key).digest()
            block += 1

    draw = stream()
    if kind == "name":
        consonants, vowels, male, female = SYLLABLES["cyrillic" if "а" <= value[0] <= "я" else "latin"]
        body = "".join(consonants[next(draw) % len(consonants)] + vowels[next(draw) % len(vowels)]
                       for _ in range(max(2, len(value) // 2) + attempt // 4))
        return body + "r" + {"male": male, "female": female}[gender] if gender in ("male", "female") else body
    if kind == "address":
        return ".".join(str(next(draw) % 254 + 1) for _ in range(4))
    if kind == "ipv6":
        return str(IPv6Address(bytes([0x20 + next(draw) % 32, *(next(draw) for _ in range(15))])))
    keep = len("AKIA") if value.startswith("AKIA") else value.rfind(".") if kind == "email" else 0
    if kind == "card":
        keep = 4 if value[0] == "2" else 2 if value[:2] in ("34", "37") else 1      # what tells the maker
    out = []
    for i, c in enumerate(value):
        fixed = i >= keep if kind == "email" else i < keep
        n = next(draw)
        masked = kind == "secret" and attempt > 0     # signs alone would leave nothing to draw
        out.append(c if fixed or not (masked or c.isalnum()) else str(n % 10) if c.isdigit() else chr(
            (ord("A") if c.isupper() else ord("а") if "а" <= c <= "я" else ord("a")) + n % 26))
    if kind == "card" and _luhn(value) == 0:
        out[-1] = next(d for d in "0123456789" if _luhn("".join(out[:-1]) + d) == 0)
    return "".join(out)


def _written_like(mention: str, kind: str, new: str) -> str:
    """``new`` with the punctuation and capitals of the mention that it replaces."""
    if kind in DIGITS:
        digits = iter(new)
        return "".join(next(digits) if c.isdigit() else c for c in mention)
    if kind == "name":
        return new.upper() if mention.isupper() else new.capitalize()
    return new.upper() if kind in ("email", "ipv6") and mention.isupper() else new


def _assigned(entities: DataFrame) -> DataFrame:
    """(kind, value, new): a surrogate for every entity (kind, value, gender) that no other one has and that is no entity itself."""
    draw = F.udf(surrogate)
    done, waiting = None, entities
    for attempt in range(MOST_ATTEMPTS):
        tried = waiting.withColumn("new", draw("kind", "value", F.lit(attempt), "gender"))
        free = staged(tried).join(entities.select("kind", F.col("value").alias("new")), ["kind", "new"], "left_anti")
        if done is not None:
            free = free.join(done.select("kind", "new"), ["kind", "new"], "left_anti")
        first = free.groupBy("kind", "new").agg(F.min("value").alias("value")).select("kind", "value", "new")
        done = staged(first if done is None else done.unionAll(first))
        waiting = staged(entities.join(done, ["kind", "value"], "left_anti"))
        if waiting.isEmpty():
            return done
    raise ValueError("more entities of a kind than its format has values")


def with_surrogates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text`` replaced. Only documents that hold any are shuffled.

    Null texts stay null. Rows with the same key, or without one, are replaced like any other.
    """
    column = docs.columns.index(text)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted({m[2:] for m in mentions(t.as_py() or "")}) for t in batch.column(1)]
            rows = pa.array([i for i, own in enumerate(found) for _ in own], pa.int64())
            pairs = [pair for own in found for pair in own]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), *(
                pa.array([p[k] for p in pairs], pa.string()) for k in (0, 1, 2))], names=["doc", "kind", "value", "gender"])

    def having(wanted: bool):
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array([bool(mentions(t.as_py() or "")) == wanted for t in batch.column(column)], pa.bool_()))
        return keep

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for old, known in zip(batch.column(column).to_pylist(), batch.column(batch.num_columns - 1).to_pylist()):
                new = {(e["kind"], e["value"]): e["new"] for e in known}
                parts, at = [], 0
                for m in mentions(old):
                    parts += [old[at:m.low], _written_like(old[m.low:m.high], m.kind, new[m.kind, m.value])]
                    at = m.high
                texts.append("".join(parts) + old[at:])
            columns = batch.columns[:-1]
            columns[column] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names[:-1])

    kind = docs.schema[key].dataType.simpleString()
    held = staged(docs.select(key, text).mapInArrow(find, f"doc {kind}, kind string, value string, gender string").distinct())
    told = F.collect_set(F.nullif("gender", F.lit("")))      # a name that goes with both genders shows none
    assigned = _assigned(staged(held.groupBy("kind", "value").agg(
        F.when(F.size(told) == 1, F.get(told, F.lit(0))).otherwise("").alias("gender"))))
    doc, known = fresh("doc"), fresh("known")
    by_doc = held.select("doc", "kind", "value").distinct().join(assigned, ["kind", "value"]).groupBy(F.col("doc").alias(doc)).agg(
        F.collect_list(F.struct("kind", "value", "new")).alias(known))
    changed = docs.mapInArrow(having(True), docs.schema).join(by_doc, F.col(f"`{key}`").eqNullSafe(F.col(doc))).drop(doc)
    return docs.mapInArrow(having(False), docs.schema).unionAll(changed.mapInArrow(replace, docs.schema))


def document_surrogates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text with surrogates for the personal data and secrets in it."""
    return with_surrogates(read(spark, root, "documents").select("doc_id", "text"))
