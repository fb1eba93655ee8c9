"""Licences that texts name or quote, found by ordered signature rules.

Only texts with a keyword of some signature are looked at, and in them the places with a word that a signature begins with. The first rule that matches there
wins; of two matches one of which lies within the other, the one of the later rule goes. Every
step is a function of one row, so nothing is shuffled.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, functions as F

from videorank.llm.frames import without
from videorank.llm.license_rules import Rule, keywords, license_rules

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # ASCII other than digits and lower-case letters
WINDOW = 24  # words that a signature may span


def find_licenses(documents: DataFrame, *, text_col: str = "text", rules: list[Rule] | None = None, phrases: tuple[str, ...] = ()) -> DataFrame:
    """``documents`` with ``n_words``, ``licenses`` and ``phrases``.

    Words are runs of letters and digits (and of any other characters beyond ASCII), A-Z lower-cased. A licence has its ``label``, its
    ``certainty`` and the numbers of its ``start`` word (from 0) and of the word after its ``end``. ``phrases`` lists
    where each of the given phrases' words stand one after another, whatever the rules say there
    (``start`` and ``phrase``). Null and empty texts have no words and no licences; repeated rows are
    treated alike, and columns with the names of new ones are replaced.
    """
    rules = license_rules() if rules is None else rules
    by_word: dict[str, list[Rule]] = {}
    for rule in rules:
        by_word.setdefault(rule.word, []).append(rule)
    known = F.create_map(*[x for word, own in by_word.items() for x in (F.lit(word), F.array(*[_literal(r) for r in own]))])
    first_words = sorted({*by_word, *[p.split()[0] for p in phrases]})

    table = without(documents, "n_words", "licenses", "phrases", "_words", "_places", "_found")
    lowered = F.translate(F.coalesce(F.col(text_col), F.lit("")), ascii_uppercase, ascii_lowercase)
    table = table.withColumn("_words", F.array_remove(F.split(lowered, BETWEEN_WORDS), ""))

    telling = sorted({k for r in rules for k in r.keywords} | {k for p in phrases for k in keywords(p)})
    gates = F.array(*map(F.lit, first_words))
    places = F.filter(F.sequence(F.lit(1), F.size("_words")), lambda i: F.array_contains(gates, F.element_at("_words", i)))
    windows = F.transform(places, lambda i: F.struct((i - 1).alias("start"), F.element_at("_words", i).alias("word"),
                                                     F.array_join(F.slice("_words", i, WINDOW), " ").alias("text")))
    none = F.array().cast("array<struct<start:int,word:string,text:string>>")
    table = table.withColumn("_places", F.when(F.arrays_overlap("_words", F.array(*map(F.lit, telling))), windows).otherwise(none))
    table = table.withColumn("_found", F.filter(F.transform("_places", lambda p: _first_match(p, known)), lambda m: m.isNotNull()))
    licenses = F.transform(F.filter("_found", _stands), lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), m["label"].alias("label"), m["certainty"].alias("certainty")))
    said = F.flatten(F.array(*map(_phrase_places, phrases))) if phrases else F.array().cast("array<struct<start:int,phrase:string>>")
    return table.select(*without(documents, "n_words", "licenses", "phrases").columns, F.size("_words").alias("n_words"),
                        licenses.alias("licenses"), said.alias("phrases"))


def _phrase_places(phrase: str) -> Column:
    """Where the words of ``phrase`` stand one after another."""
    found = F.filter("_places", lambda p: F.startswith(F.concat(p["text"], F.lit(" ")), F.lit(f"{phrase} ")))
    return F.transform(found, lambda p: F.struct(p["start"].alias("start"), F.lit(phrase).alias("phrase")))


def _literal(rule: Rule) -> Column:
    return F.struct(F.lit(rule.pattern).alias("pattern"), F.lit(rule.priority).alias("priority"), F.lit(rule.label).alias("label"), F.lit(rule.certainty).alias("certainty"))


def _first_match(place: Column, known: Column) -> Column:
    """What the first matching rule finds at a place: from word ``start`` to before word ``end``; null if none matches."""
    rules = F.coalesce(F.try_element_at(known, place["word"]), F.array().cast("array<struct<pattern:string,priority:int,label:string,certainty:double>>"))
    match = F.get(F.filter(rules, lambda r: F.regexp_like(place["text"], r["pattern"])), F.lit(0))
    words = F.size(F.split(F.regexp_substr(place["text"], match["pattern"]), " "))
    return F.when(match.isNotNull(), F.struct(place["start"].alias("start"), (place["start"] + words).alias("end"), match["priority"].alias("priority"),
                                              match["label"].alias("label"), match["certainty"].alias("certainty")))


def _stands(match: Column, at: Column) -> Column:
    """Whether no match of an earlier rule holds ``match`` or lies within it.

    A match has at most ``WINDOW`` words and a place one match, so only so many neighbours can overlap it.
    """
    first = F.greatest(at - WINDOW, F.lit(0))
    near = F.slice("_found", first + 1, 2 * WINDOW + 1)
    inside = lambda a, b: (a["start"] >= b["start"]) & (a["end"] <= b["end"])
    return ~F.exists(near, lambda m: (m["priority"] < match["priority"]) & (inside(match, m) | inside(m, match)))
