"""Licence scans by sentence recognition.

Texts are split into sentences, and sentences known from licences get their identifiers. Rules then
name licences by sequences of identifiers. They are tried in order, and sentences that one rule has
used are not there for the next, so a full licence text is not also reported by its parts.
"""

from __future__ import annotations

import re
import zlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from insolelab.llm.licence_texts import RULES, SENTENCES

#: A sentence ends at its mark before white space, and at an empty line.
SENTENCE_END = r"(?<=[.!?:;])\s+|\n\s*\n"
OTHER = r"[^\p{L}\p{N}]+"


def _normal(sentence: str) -> str:
    return re.sub(r"[\W_]+", " ", sentence.lower()).strip()


def _sentence_table() -> Column:
    """The known sentences as an array of small maps to identifiers; a sentence's CRC-32 gives its place."""
    known = {_normal(sentence): f"<{name}>" for name, sentences in SENTENCES.items() for sentence in sentences}
    slots = [{"": None} for _ in known]
    for sentence, name in known.items():
        slots[zlib.crc32(sentence.encode()) % len(slots)][sentence] = name
    return F.array(*[F.create_map(*[F.lit(x).cast("string") for pair in slot.items() for x in pair]) for slot in slots])


def _identifiers(text: Column) -> Column:
    """The known sentences of a text as one string, each identifier in angle brackets.

    Where a sentence is not known, its lines are looked up, as they may be sentences without a mark.
    """
    table = _sentence_table()

    def look_up(sentence: Column) -> Column:
        normal = F.trim(F.regexp_replace(F.lower(sentence), OTHER, " "))
        # Bound once by the inner function: hash and comparison need the same normal form.
        return F.get(F.transform(F.array(normal), lambda s: F.try_element_at(
            F.get(table, F.pmod(F.crc32(s), F.size(table)).cast("int")), s)), F.lit(0))

    return F.array_join(F.transform(F.split(text, SENTENCE_END), lambda s: F.coalesce(
        look_up(s), F.when(F.contains(s, F.lit("\n")), F.array_join(F.transform(F.split(s, "\n"), look_up), "")))), "")


def _licences(found: Column) -> Column:
    """Licences of the rules that match, in rule order."""
    rules = F.array(*[F.struct(F.lit(name).alias("licence"), F.lit("".join(f"<{s}>" for s in sentences)).alias("sentences"))
                      for name, sentences in RULES])
    start = F.struct(found.alias("left"), F.array().cast("array<string>").alias("licences"))
    step = lambda state, rule: F.struct(
        F.replace(state["left"], rule["sentences"], F.lit("|")).alias("left"),
        F.when(F.contains(state["left"], rule["sentences"]), F.array_append(state["licences"], rule["licence"]))
        .otherwise(state["licences"]).alias("licences"))
    return F.when(found == "", F.array().cast("array<string>")).otherwise(
        F.array_distinct(F.aggregate(rules, start, step, lambda state: state["licences"])))


def scan_licences(docs: DataFrame) -> DataFrame:
    """The licences that each document states.

    Sentences are compared without case, punctuation and line breaks. Reads ``doc_id`` and
    ``text``; other columns are ignored. Returns one row per row of ``docs``: ``doc_id``,
    ``licences`` (names, empty if none), ``sentences`` (the identifiers found, in text order) and
    ``has_licence``. Null and empty texts have no licences. Repeated rows are scanned each.
    """
    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", _identifiers(text).alias("found"))
    return found.select(
        "doc_id", _licences(F.col("found")).alias("licences"),
        F.regexp_extract_all("found", F.lit("<([^>]+)>"), F.lit(1)).alias("sentences")).select(
        "doc_id", "licences", "sentences", (F.size("licences") > 0).alias("has_licence"))
