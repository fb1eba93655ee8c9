"""Spelling variants: rare words that differ from a common one by a single letter.

An edit leaves what stands before it and what stands after it as it was. So each word is listed under
its variable-length grams: runs of letters from its start and from its end that are as long as needed to
be rare. A dictionary of the frequent grams says how long that is. To find a word's neighbours it is enough to merge
the lists of one gram from each end that don't overlap, as an edit affects at most one of the two.
What the lists share is then compared exactly.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

LETTERS = r"[A-Za-zÀ-ÿ]+"
SHORTEST_GRAM = 2
GRAMS = "word string, n long, letters int, grams array<string>, lookups array<string>"


def spelling_variants(documents: DataFrame, *, text_col: str = "text", min_letters: int = 5, min_count: int = 3,
                      times_as_common: int = 2, sample_words: int = 200_000, list_length: int = 100) -> DataFrame:
    """The words of ``documents`` with the common spelling that each one is a variant of.

    Words are runs of Latin letters with A-Z lower-cased, of ``min_letters`` letters and ``min_count``
    occurrences (``n``) at least. Two are near if one inserted, deleted or replaced letter turns one
    into the other; ``n_near`` counts a word's near ones. ``form`` is the most common of them (ties: the
    first in code-point order) if it is ``times_as_common`` times as common as the word, and ``form_n`` its
    count. ``root`` is where the forms lead to in the end, the word itself if it has none. Null and
    wordless texts have no words, repeated rows count each. ``sample_words`` words at most shape the
    dictionary of grams, which aims at lists of ``list_length`` words; no word is left out, whatever it holds.
    """
    if min_letters < 2 * SHORTEST_GRAM:
        raise ValueError(f"words need {2 * SHORTEST_GRAM} letters for a gram from each end")
    lowered = F.translate(text_col, ascii_uppercase, ascii_lowercase)
    found = documents.select(F.explode(F.regexp_extract_all(lowered, F.lit(LETTERS), F.lit(0))).alias("word"))
    words = (found.where(F.length("word") >= min_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count).checkpoint())
    near = near_words(words, sample_words, list_length)
    first = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near")))
    forms = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), first.alias("first"))
    judged = words.join(forms, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(-F.col("first.rank") >= times_as_common * F.col("n"), F.struct(F.col("first.near").alias("form"), (-F.col("first.rank")).alias("n"))).alias("form"))
    judged = judged.select("word", "n", "n_near", "form.form", F.col("form.n").alias("form_n")).checkpoint()
    ends = follow(judged.where("form is not null").select("word", F.col("form").alias("root")))
    return judged.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def near_words(words: DataFrame, sample_words: int = 200_000, list_length: int = 100) -> DataFrame:
    """Each ``word`` of ``words`` (distinct, with ``n``) with each word one letter away (``near``, ``near_n``)."""
    total = words.count()
    share = max(-(-total // sample_words), 1)
    sample = [r["word"] for r in words.where(F.pmod(F.xxhash64("word"), F.lit(share)) == 0).select("word").collect()]
    frequent = gram_dictionary(sample, max(list_length / share, 1))

    def decompose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).to_pylist()
            grams, lookups = zip(*[variable_grams(w, frequent) for w in texts]) if texts else ((), ())
            kind = pa.list_(pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(map(len, texts), pa.int32()), pa.array(grams, kind), pa.array(lookups, kind)],
                                             names=["word", "n", "letters", "grams", "lookups"])

    split = words.select("word", "n").mapInArrow(decompose, GRAMS).checkpoint()
    # The shorter word of a pair looks the longer one up, so a list holds words of one length.
    lists = split.select("word", "n", "letters", F.explode("grams").alias("gram"))
    asked = split.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.explode("lookups").alias("gram"), F.col("letters").alias("own"))
    asked = asked.select("near", "near_n", "gram", F.explode(F.array("own", F.col("own") + 1)).alias("letters"))
    pairs = lists.join(asked, ["gram", "letters"]).where((F.col("word") != F.col("near")) & (F.levenshtein("word", "near", 1) == 1))
    one, other = F.struct("word", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.select(F.explode(F.array(one, other)).alias("pair")).select("pair.*").distinct()


def gram_dictionary(words: list[str], rows: float) -> dict[str, int]:
    """The grams that more than ``rows`` of ``words`` have, with their number; longer ones only where the shorter are in it."""
    frequent: dict[str, int] = {}
    length, left = SHORTEST_GRAM, words
    while left:
        counts = Counter(g for w in left if len(w) >= length for g in _ends(w, length))
        frequent.update({g: n for g, n in counts.items() if n > rows})
        left = [w for w in left if len(w) > length and any(g in frequent for g in _ends(w, length))]
        length += 1
    return frequent


def variable_grams(word: str, frequent: dict[str, int]) -> tuple[list[str], list[str]]:
    """The grams that ``word`` is listed under, and the two of them that its neighbours are looked up by.

    From either end, grams grow until one isn't ``frequent``. The two don't overlap, so an edit affects
    one of them at most; of all such pairs, theirs are the shortest lists.
    """
    sides: list[list[str]] = [[], []]
    for side, grams in enumerate(sides):
        for length in range(SHORTEST_GRAM, len(word) + 1):
            grams.append(_ends(word, length)[side])
            if grams[-1] not in frequent:
                break
    start, end = sides
    cuts = [(frequent.get(a, 0) + frequent.get(b, 0), a, b) for a in start for b in end[: max(len(word) - len(a) + 2 - SHORTEST_GRAM, 0)][-1:]]
    return start + end, list(min(cuts)[1:])


def _ends(word: str, length: int) -> tuple[str, str]:
    """The gram at the start of ``word`` and that at its end; ``<`` and ``>`` tell them apart."""
    return f"<{word[:length]}", f"{word[-length:]}>"


def follow(links: DataFrame) -> DataFrame:
    """``links`` (``word``, ``root``) with ``root`` moved on to the end of its chain; chains have no circles.

    Each round doubles the links passed, so their number grows with the logarithm of the longest chain.
    """
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = links.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")).checkpoint()
        links = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return links
