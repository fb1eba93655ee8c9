"""The search for benchmark passages against an edit distance over all places of made-up texts."""

import random

import pytest

from videorank.llm import decontamination as dc
from videorank.llm.decontamination import BenchmarkIndex, find_benchmark_passages


def least_edits(item, text):
    """The fewest edits that turn ``item`` into some stretch of ``text``, and the first place where such a stretch ends."""
    row = list(range(len(item) + 1))
    best = (len(item), 0)
    for end, word in enumerate(text, 1):
        after = [0]
        for i, own in enumerate(item, 1):
            after.append(min(row[i - 1] + (own != word), row[i] + 1, after[-1] + 1))
        row = after
        best = min(best, (row[-1], end))
    return best


def planted(seed):
    """Items of 1 to 40 words from few words, and texts that hold edited copies of some, several times or side by side."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(60)]
    items = [[rng.choice(words) for _ in range(n)] for n in [1, 2, 3, 5, 7, 8, 9, 11, 12, 15, 18, 25, 33, 40] for _ in range(2)]
    texts = []
    for _ in range(120):
        text = [rng.choice(words[20:]) for _ in range(rng.randrange(40))]
        for _ in range(rng.randrange(3)):
            copy = list(rng.choice(items))
            for _ in range(rng.randrange(max(len(copy) // 4, 1))):
                at = rng.randrange(len(copy))
                copy[at : at + rng.randrange(2)] = rng.choice([[], ["new"], ["new"]])
            text += copy + [rng.choice(words[20:]) for _ in range(rng.choice([0, 1, 30]))]
        texts.append(text)
    return items, texts


@pytest.mark.parametrize("most_walks", [256, 0])
def test_passages_equal_the_edit_distance_at_all_places(monkeypatch, most_walks):
    """With walks, and where these don't reach the recall."""
    monkeypatch.setattr(dc, "MOST_WALKS", most_walks)
    wanted = found_too = 0
    for seed in range(4):
        items, texts = planted(seed)
        index = BenchmarkIndex([str(i) for i in range(len(items))], [" ".join(w) for w in items], 0.2, 8)
        found = index.search([" ".join(t) for t in texts])
        for text, passages in zip(texts, found, strict=True):
            want = {}
            for i, item in enumerate(items):
                edits, end = least_edits(item, text)
                if edits <= (0.2 * len(item) if len(item) >= 8 else 0) and text:
                    want[str(i)] = (edits, end)
            got = {p["item"]: (p["edits"], p["end_word"]) for p in passages}
            assert got.items() <= want.items()
            wanted, found_too = wanted + len(want), found_too + len(got)
    assert wanted > 500 and found_too >= (dc.RECALL if most_walks else 1) * wanted


def test_short_and_nameless_items(spark):
    benchmark = spark.createDataFrame([(1, "What is tea?"), (None, "What is tea?"), (None, " ".join(f"n{i}" for i in range(20))), (3, None), (4, " ... "), (5, "")], "item_id int, text string")
    rows = [(1, "x, what IS tea", "a"), (2, "what is green tea", "b"), (3, "y " + " ".join(f"n{i}" for i in range(20)), "c"), (4, None, "d"), (5, "", "e"), (6, "what is", "f"), (1, "x, what IS tea", "a")]
    found = find_benchmark_passages(spark.createDataFrame(rows, "doc_id int, text string, Passages string"), benchmark).collect()
    names = sorted((r["doc_id"], sorted(str(p["item"]) for p in r["passages"])) for r in found)
    assert names == [(1, ["1", "None"]), (1, ["1", "None"]), (2, []), (3, ["None"]), (4, []), (5, []), (6, [])]
    assert find_benchmark_passages(spark.createDataFrame(rows[:2], "doc_id int, text string, x string"), benchmark.where("false")).count() == 2
    assert find_benchmark_passages(spark.createDataFrame([], "doc_id int, text string"), benchmark).count() == 0
