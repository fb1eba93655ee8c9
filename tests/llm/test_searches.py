"""Hard negatives, licences and spelling variants against plain Python over small made-up rows, odd ones included."""

import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from videorank.llm import hard_negatives as hn
from videorank.llm.license_rules import license_rules
from videorank.llm.licenses import find_licenses
from videorank.llm.spelling import follow, gram_dictionary, spelling_variants, variable_grams

PHRASES = ("gnu general public license", "cc by", "mit license")


def mined_by_hand(rows, is_anchor, k=5):
    """Every anchor against every row."""
    usable = {i: (label, np.floor(np.array(v, float) * 256).astype(int)) for i, label, v in rows
              if None not in (i, label, v) and all(x is not None and np.isfinite(x) for x in v)}
    want = []
    for a in filter(is_anchor, usable):
        score = {i: int(v @ usable[a][1]) for i, (_, v) in usable.items() if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if usable[i][0] == usable[a][0]][:k]:
            near = [i for i in order if usable[i][0] != usable[a][0] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            want += [(a, p, rank, n, score[p], score[n]) for rank, n in enumerate(near[:k], 1)]
    return sorted(want)


def vectors(seed, rows=700, spread=0.3):
    """Clusters of vectors of varied length, equal ones, a large group of copies, and unusable rows."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, 6))
    made = [(i, int(rng.integers(4)), (centres[rng.integers(12)] * rng.uniform(0.2, 3) + spread * rng.normal(size=6)).tolist()) for i in range(rows)]
    made += [(rows + i, i % 3, [1.0, 0.5, 0.0, 0.0, 0.0, -0.5]) for i in range(300)]
    odd = [(None, 1, [1.0] * 6), (5000, None, [1.0] * 6), (5010, 1, None), (5020, 1, [1.0, None] * 3), (5030, 1, [float("nan")] * 6), (5040, 1, [float("inf")] * 6),
           (5050, 2, [0.0] * 6)]
    return made + odd


@pytest.mark.parametrize("bucket,selective", [(1 << 13, 0.1), (64, 1.0), (64, 0.0)])
def test_hard_negatives_equal_all_pairs(monkeypatch, bucket, selective):
    """In one large bucket, and in small ones where all queries use the sorted lists or none does."""
    monkeypatch.setattr(hn, "BUCKET_ROWS", bucket)
    monkeypatch.setattr(hn, "SELECTIVE", selective)
    rng = np.random.default_rng(3)
    ids, labels = np.arange(900), rng.integers(0, 3, 900)
    table = np.floor(256 * rng.normal(size=(900, 5)) * rng.uniform(0.1, 4, size=(900, 1)))
    table[500:700] = table[500]
    anchors = np.arange(0, 900, 30)
    low = np.full(30, -1e12)
    for same in (True, False):
        best = hn.Best(30, 4)
        queries = hn.Queries(table[anchors], np.arange(30), anchors, labels[anchors], low, np.full(30, 200_000.0), same)
        for part in np.split(rng.permutation(900), 3):
            hn.search_rows(queries, best, ids[part], labels[part], table[part])
        for q, a in enumerate(anchors):
            score = table @ table[a]
            fits = [i for i in ids if i != a and (labels[i] == labels[a]) == same and score[i] <= 200_000]
            assert best.ids[q].tolist() == sorted(fits, key=lambda i: (-score[i], i))[:4]


def test_hard_negatives_of_odd_rows(spark):
    rows = vectors(1)
    table = spark.createDataFrame([(*r, "x") for r in [*rows, rows[3], rows[10]]], "vec_id long, label int, embedding array<double>, rank string")
    found = hn.hard_negatives(table, F.col("vec_id") % 10 == 0, anchors_at_once=40)
    assert sorted(map(tuple, found.collect())) == mined_by_hand(rows, lambda i: i % 10 == 0)
    assert hn.hard_negatives(table.where("false"), F.lit(True)).count() == 0


def test_short_vectors_end_in_zeros(spark):
    rows = [(0, 1, [1.0, 2.0]), (1, 1, [1.0]), (2, 2, [0.5, 0.25, 9.0]), (3, 2, [])]
    found = hn.hard_negatives(spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>"), F.col("vec_id") == 0)
    assert [tuple(r) for r in found.collect()] == [(0, 1, 1, 2, 256 * 256, 256 * 256)]


def test_every_signature_has_its_keyword_and_can_match(spark):
    rules = license_rules()
    assert len(rules) > 200 and [r.priority for r in rules] == list(range(len(rules)))
    for rule in rules:
        body = rule.pattern.removeprefix("^").removesuffix("(?= |$)")
        plain = re.sub(r"\(\?:[^)]*\)\?", "", body).replace("(?: [^ ]+){1,6}", " x").replace("(?: [^ ]+){1,5}", " x").replace("(?: [0-9]+)*", "").replace("(?: v?[0-9]+)*", "")
        for spelling, first in product("cs", (True, False)):
            text = re.sub(r"\(\?:([^)]*)\)", lambda m, first=first: m[1].split("|")[0 if first else -1], plain).replace("[cs]", spelling)
            text = re.sub(r".\?", "", text).replace("[^ ]+", "x")
            assert re.search(rule.pattern, text), (rule, text)
            assert text.split()[0] == rule.word and set(rule.keywords) & set(text.split()), (rule, text)


@pytest.mark.parametrize("text,labels", [
    ("Released under the GNU General Public License, version 3 or later.", ["gpl-3.0-or-later"]),
    ("SPDX-License-Identifier: GPL-2.0-or-later", ["gpl-2.0-or-later"]), ("SPDX-License-Identifier: Odd-1.0", ["other"]),
    ("licensed under the terms of the Foo Bar License", ["other"]), ("CC BY-NC-SA 4.0; see creativecommons.org/licenses/by-nc-sa/4.0", ["cc-by-nc-sa-4.0"] * 2),
    ("3-clause BSD license, or the MIT Licence", ["bsd-3-clause", "mit"]), ("ein Text mit Lizenz", ["mit"]), ("a mit b, the apache tribe", []),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy", ["mit"]), (None, []), ("", []), ("...", []),
])
def test_licences_of_a_text(spark, text, labels):
    row = find_licenses(spark.createDataFrame([(1, text, 0)], "doc_id int, text string, N_Words int")).first()
    assert [x["label"] for x in row["licenses"]] == labels


def test_phrases_stand_where_their_words_do(spark):
    rng = random.Random(2)
    pieces = ["GNU", "General", "Public", "License", "CC", "by", "MIT", "mit", "license", "é", "x2", "\n", "-", "--- ", "CC-BY"]
    texts = [" ".join(rng.choice(pieces) for _ in range(rng.randrange(60))) for _ in range(300)] + ["filler " * 30000 + "CC BY 4.0", "mit license " * 3000]
    found = find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(8), phrases=PHRASES).collect()
    for row in found:
        words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", texts[row["doc_id"]].lower())
        joined = [" ".join(words[i : i + 4]) + " " for i in range(len(words))]
        assert row["n_words"] == len(words)
        assert sorted((p["start"], p["phrase"]) for p in row["phrases"]) == sorted((i, p) for p in PHRASES for i, w in enumerate(joined) if w.startswith(p + " "))


def variants_by_hand(texts):
    low = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(low)))
    counts = {w: n for w, n in counts.items() if n >= 3 and len(w) >= 5}

    def near(a, b):
        if len(a) > len(b):
            a, b = b, a
        same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
        return a != b and len(b) - len(a) < 2 and (a[same + 1 :] if len(a) == len(b) else a[same:]) == b[same + 1 :]

    others = {w: [v for v in counts if near(w, v)] for w in counts}
    best = {w: min(v, key=lambda x: (-counts[x], x)) for w, v in others.items() if v}
    form = {w: v for w, v in best.items() if counts[v] >= 2 * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return sorted((w, form.get(w), root(w), n, len(others[w]), counts.get(form.get(w))) for w, n in counts.items())


@pytest.mark.parametrize("letters,list_length", [("ab", 1), ("abcé", 3), ("abcdefgh", 100)])
def test_spelling_variants_equal_all_pairs(spark, letters, list_length):
    """Few letters make crowded grams and long chains of forms."""
    rng = random.Random(letters)
    words = ["".join(rng.choice(letters) for _ in range(rng.randrange(4, 9))) for _ in range(150)]
    words += [w[:i] + rng.choice(letters) + w[i + rng.randrange(2) :] for w in words for i in [rng.randrange(len(w))]]
    texts = [", ".join(rng.choice(words[: 1 + rng.randrange(len(words))]) for _ in range(50)).title() for _ in range(60)] + [None, "", "123 ...", words[0] * 3000]
    table = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    found = spelling_variants(table, list_length=list_length, sample_words=100)
    assert sorted(map(tuple, found.collect()), key=lambda r: r[0]) == variants_by_hand(texts)


def test_spelling_of_an_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0
    with pytest.raises(ValueError):
        spelling_variants(spark.createDataFrame([], "text string"), min_letters=3)


def test_grams_for_a_lookup_never_overlap():
    words = ["".join(w) for w in product("ab", repeat=6)]
    frequent = gram_dictionary(words, 5)
    for word in words + ["aaaa", "aaaaaaaaaaaa", "zzzzz"]:
        grams, lookups = variable_grams(word, frequent)
        start, end = lookups[0][1:], lookups[1][:-1]
        assert set(lookups) <= set(grams) and word.startswith(start) and word.endswith(end) and len(start) + len(end) <= len(word)


def test_chains_are_followed_to_their_end(spark):
    links = [(f"{i:03}", f"{i + 1:03}") for i in range(40)]
    assert {r["root"] for r in follow(spark.createDataFrame(links, "word string, root string")).collect()} == {"040"}
