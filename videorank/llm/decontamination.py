"""Benchmark passages in documents, found even where some of their words were changed.

Edit distance is hard to search by, Hamming distance is easy. A random walk over a text (the
CGK embedding) turns one into the other: at each step it writes out the current word and moves on or
stays, as a random bit of that step and word says. Two texts that differ by an edit soon walk in step
again, so most of what they write agrees. Each of several walks samples a few of its steps as a hash
key; windows of the documents that share a key with an item are compared with it exactly. Walks are
added until they find the wanted share of trial copies with as many edits as are allowed.

Most places of a text are ruled out before: an edit spoils three sequences of three words at most,
so a passage keeps many of its item's.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, functions as F

from videorank.llm.frames import add_columns, without
from videorank.llm.words import mix, word_blocks

RECALL = 0.995  # share of trial copies, edited as much as allowed, that the walks have to find
MOST_WALKS = 256  # hash tables for items of similar length; if they miss the recall, all places that aren't ruled out are compared
TRIALS = 1000
SAMPLED = 3  # steps in a key
GROWTH = 1.25  # lengths of items that are searched with one window differ by this factor at most
EARLY = 4  # the first sampled step is one of so many
SEARCH_BYTES = 4 << 20  # text that is searched at once; few places are left of it, and each walk has a fixed cost
_PRESENT, _AT_STEP = 1 << 20, 1 << 14


class _Walk(NamedTuple):
    """One hash table: which steps make the key, the items' keys (sorted), and their words at each step."""

    seed: int
    begin: int  # the item's word that the walk begins at
    steps: list[int]
    keys: np.ndarray
    items: np.ndarray
    words: list[np.ndarray]


class _Lengths(NamedTuple):
    """Items of similar length."""

    shortest: int
    least_words: int  # words that some item has, in a window that holds one of these, however edited
    least_threes: int  # and sequences of three words
    walks: list[_Walk]
    compared: list[int]  # items to compare with every place


class BenchmarkIndex:
    """Some benchmark items, ready to be looked for in texts."""

    def __init__(self, names: list[str], texts: list[str], max_edits: float, min_words: int):
        words: dict[int, list[np.ndarray]] = {}
        for block in word_blocks(texts, punctuation=False):
            for i in np.unique(block.doc).tolist():
                words.setdefault(i, []).append(block.hash[block.doc == i])
        found = {i: np.concatenate(w) for i, w in words.items()}
        self.short: dict[int, dict[int, list[str | None]]] = {}  # names by number of words and hash of all words
        for i, w in found.items():
            if len(w) < min_words:
                self.short.setdefault(len(w), {}).setdefault(int(_sequences(w, len(w))[0]), []).append(names[i])
        self.names = [names[i] for i in found if len(found[i]) >= min_words]
        self.words = [w for w in found.values() if len(w) >= min_words]
        self.edits = [int(max_edits * len(w)) for w in self.words]
        self.masks = [reduce(lambda m, at: m | {at[1]: m.get(at[1], 0) | 1 << at[0]}, enumerate(w.tolist()), {}) for w in self.words]
        self.present = np.zeros(_PRESENT, dtype=bool)
        for w in self.words:
            self.present[_slot(w, _PRESENT)] = True
        threes = np.concatenate([np.zeros(0, np.uint64), *[_sequences(w, 3) for w in self.words]])
        self.threes = np.zeros(1 << min(max(16, (64 * len(threes)).bit_length()), 24), dtype=bool)  # sparse, so that few others pass
        self.threes[_slot(threes, len(self.threes))] = True
        self.groups: list[_Lengths] = []
        todo = sorted(range(len(self.words)), key=lambda i: len(self.words[i]))
        while todo:
            shortest = len(self.words[todo[0]])
            group = [i for i in todo if len(self.words[i]) <= GROWTH * shortest]
            todo = todo[len(group):]
            self.groups.append(self._index(group, shortest))

    def _index(self, group: list[int], shortest: int) -> _Lengths:
        draw = np.random.default_rng(shortest)
        text = np.concatenate([self.words[i] for i in group])
        start = np.cumsum([0, *[len(self.words[i]) for i in group[:-1]]])
        edited, at, source = self._trials(group, draw)
        missed = np.ones(len(at), dtype=bool)
        walks: list[_Walk] = []
        while len(walks) < MOST_WALKS and missed.mean() > 1 - RECALL:
            seed, begin = len(walks), int(draw.integers(shortest // 2 + 1))
            # An early step rules most places out. A walk moves on at every second step, so all lie within the item.
            later = draw.choice(np.arange(EARLY, max(int(1.6 * (shortest - begin)), EARLY + SAMPLED)), SAMPLED - 1, replace=False)
            steps = [int(draw.integers(EARLY)), *sorted(later.tolist())]
            words = [np.zeros(_AT_STEP, dtype=bool) for _ in steps]
            _, key = _walk(text, start + begin, seed, steps, words, learn=True)
            order = np.argsort(key, kind="stable")
            walks.append(_Walk(seed, begin, steps, key[order], np.array(group)[order], words))
            trial = np.flatnonzero(missed)
            place, found = _walk(edited, at[trial] + begin, seed, steps, words)
            trial = trial[np.searchsorted(at[trial] + begin, place)]
            missed[trial[found == key[source[trial]]]] = False
        edits = max(self.edits[i] for i in group)
        return _Lengths(shortest, shortest - edits, shortest - 2 - 3 * edits, walks, group if missed.mean() > 1 - RECALL else [])

    def _trials(self, group: list[int], draw: np.random.Generator) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Copies of items with all allowed edits at random places: words, where each begins, and its item's place in ``group``."""
        source = draw.integers(len(group), size=TRIALS)
        copies = []
        for i in source.tolist():
            words = self.words[group[i]]
            new = draw.integers(1 << 63, size=len(words), dtype=np.uint64)
            kinds = np.zeros(len(words), dtype=int)
            kinds[draw.choice(len(words), self.edits[group[i]], replace=False)] = draw.choice([1, 1, 2, 3], self.edits[group[i]])
            pair = np.stack([np.where(kinds == 1, new, words), new], axis=1)  # 1: replaced, 2: lost, 3: a word added after it
            copies.append(pair[np.stack([kinds != 2, kinds == 3], axis=1)])
        return np.concatenate(copies), np.cumsum([0, *[len(c) for c in copies[:-1]]]), source

    def search(self, texts: list[str | None]) -> list[list[dict]]:
        """Per text, the items in it: name, number of edits, and the word after which they end."""
        out: list[list[dict]] = [[] for _ in texts]
        for block in word_blocks(texts, punctuation=False, block_bytes=SEARCH_BYTES):
            first = np.flatnonzero(np.append(True, block.doc[1:] != block.doc[:-1])) if len(block.doc) else np.zeros(0, int)
            last = np.append(first[1:], len(block.doc))
            best: dict[tuple[int, int], tuple[int, int]] = {}
            for text, item, low, high in self._stretches(block.hash, first):
                slack = self.edits[item] + 2
                begin = max(low - slack, int(first[text]))
                edits, end = self._compare(item, block.hash[begin : min(high + len(self.words[item]) + slack, int(last[text]))].tolist())
                if edits <= self.edits[item]:
                    where = (int(block.doc[first[text]]), item)
                    best[where] = min(best.get(where, (edits, begin + end - int(first[text]))), (edits, begin + end - int(first[text])))
            for (text, item), (edits, end) in sorted(best.items()):
                out[text].append({"item": self.names[item], "edits": edits, "end_word": end})
            for text, name, end in self._short_items(block.hash, first, last):
                out[int(block.doc[first[text]])].append({"item": name, "edits": 0, "end_word": end})
        return out

    def _short_items(self, words: np.ndarray, first: np.ndarray, last: np.ndarray) -> list[tuple[int, str | None, int]]:
        """Texts that hold a short item word for word, its name, and the word after which it first ends."""
        found: dict[tuple[int, int, int], int] = {}
        for length, names in self.short.items():
            runs = _sequences(words, length)
            for at in np.flatnonzero(np.isin(runs, np.array(list(names), dtype=np.uint64))).tolist():
                text = int(np.searchsorted(first, at, side="right")) - 1
                if at + length <= last[text]:
                    found.setdefault((text, length, int(runs[at])), at + length - int(first[text]))
        return [(text, name, end) for (text, length, run), end in found.items() for name in self.short[length][run]]

    def _stretches(self, words: np.ndarray, first: np.ndarray) -> list[tuple[int, int, int, int]]:
        """Texts, items and the places from ``low`` to ``high`` where they may begin; close ones make one stretch."""
        place, item = self._candidates(words)
        text = np.searchsorted(first, place, side="right") - 1
        order = np.lexsort((place, item, text))
        place, item, text = place[order], item[order], text[order]
        reach = np.array([len(w) for w in self.words] or [0])[item]
        apart = (text[1:] != text[:-1]) | (item[1:] != item[:-1]) | (place[1:] - place[:-1] > reach[1:])
        begin = np.flatnonzero(np.append(True, apart)) if len(place) else np.zeros(0, int)
        end = np.append(begin[1:], len(place)) - 1 if len(place) else begin
        return list(zip(text[begin].tolist(), item[begin].tolist(), place[begin].tolist(), place[end].tolist(), strict=True))

    def _candidates(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and items that share a key. Places with too few of the items' words or sequences are passed over."""
        known = np.concatenate(([0], np.cumsum(self.present[_slot(words, _PRESENT)])))
        threes = np.concatenate(([0], np.cumsum(self.threes[_slot(_sequences(words, 3), len(self.threes))]), [0, 0]))[: len(words) + 1]
        threes = np.maximum.accumulate(threes)
        pairs: list[np.ndarray] = [np.zeros(0, np.int64)]
        for group in self.groups:
            end = np.minimum(np.arange(len(words)) + group.shortest, len(words))
            fits = (known[end] - known[:-1] >= group.least_words) & (threes[np.maximum(end - 2, 0)] - threes[:-1] >= group.least_threes)
            start = np.flatnonzero(fits)
            for item in group.compared:
                pairs.append(start * len(self.words) + item)
            for walk in group.walks:
                place, key = _walk(words, start[start + walk.begin < len(words)] + walk.begin, walk.seed, walk.steps, walk.words)
                low = np.searchsorted(walk.keys, key)
                count = np.searchsorted(walk.keys, key, side="right") - low
                hit = np.repeat(np.arange(len(place)), count)
                nth = np.arange(len(hit)) - np.repeat(np.cumsum(count) - count, count)
                pairs.append((place[hit] - walk.begin) * len(self.words) + walk.items[low[hit] + nth])
        found = np.unique(np.concatenate(pairs))
        return found // max(len(self.words), 1), found % max(len(self.words), 1)

    def _compare(self, item: int, text: list[int]) -> tuple[int, int]:
        """The least edits that turn the item into a stretch of ``text``, and where that ends.

        Each column of the edit-distance table is kept as bits: where it rises and where it falls.
        """
        masks, n = self.masks[item], len(self.words[item])
        all_bits, top = (1 << n) - 1, 1 << (n - 1)
        rises, falls, edits = all_bits, 0, n
        best = (n, 0)
        for end, word in enumerate(text, 1):
            same = masks.get(word, 0)
            down = same | falls
            across = (((same & rises) + rises) ^ rises) | same
            up_step, down_step = falls | (all_bits & ~(across | rises)), rises & across
            edits += bool(up_step & top) - bool(down_step & top)
            up_step, down_step = up_step << 1 & all_bits, down_step << 1 & all_bits
            rises, falls = down_step | (all_bits & ~(down | up_step)), up_step & down
            best = min(best, (edits, end))
        return best


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, *, text_col: str = "text", item_col: str = "item_id",
                            item_text_col: str = "text", max_edits: float = 0.2, min_words: int = 8,
                            items_at_once: int = 20000) -> DataFrame:
    """``documents`` with ``passages``: the benchmark items in each text.

    A passage has the item's id (``item``, as text), its ``edits`` and the number of the word it ends
    with (``end_word``). It may differ from the item in ``max_edits`` of the item's words: added, lost
    or replaced. Letter case (A-Z), ASCII signs and white space don't count. Items of fewer than
    ``min_words`` words have to stand there word for word. Items without words, null ones too, are left out; one without
    an id has a null name. The benchmark is taken in
    blocks of ``items_at_once`` items, so that its size doesn't matter; each block passes over all
    documents. Null and empty texts have no passages. Repeated rows stay; a column named
    ``passages`` is replaced.
    """
    kind = "array<struct<item:string,edits:int,end_word:int>>"
    found = without(documents, "passages").withColumn("passages", F.array().cast(kind))
    items = benchmark.select(F.col(item_col).cast("string").alias("name"), F.col(item_text_col).alias("text")).where("text is not null")
    blocks = -(-items.count() // items_at_once)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("name", "text"), F.lit(blocks)) == block).orderBy("name", "text").collect()
        index = BenchmarkIndex([r["name"] for r in rows], [r["text"] for r in rows], max_edits, min_words)
        found = add_columns(found, text_col, f"_passages {kind}", lambda texts, index=index: [index.search(texts)])
        found = found.withColumn("passages", F.concat("passages", "_passages")).drop("_passages")
    return found


def _slot(words: np.ndarray, size: int) -> np.ndarray:
    return words & np.uint64(size - 1)


def _sequences(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of each ``length`` words in a row."""
    out = np.full(max(len(words) - length + 1, 0), length, dtype=np.uint64)
    for i in range(length):
        out = mix(out * np.uint64(3) + words[i : i + len(out)])
    return out


def _walk(words: np.ndarray, start: np.ndarray, seed: int, steps: list[int], known: list[np.ndarray],
          learn: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Walk from each of ``start``; what is written at ``steps``, as one hash.

    Walks that write a word which no item's walk has there end early. To ``learn`` notes those words.
    """
    at, last = start, len(words) - 1
    key = np.full(len(start), seed, dtype=np.uint64)
    salt = np.uint64((seed * 2 + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
    for step in range(steps[-1] + 1):
        word = words[np.minimum(at, last)]
        if step in steps:
            table = known[steps.index(step)]
            if learn:
                table[_slot(word, len(table))] = True
            stay = table[_slot(word, len(table))]
            start, at, word, key = start[stay], at[stay], word[stay], mix(key[stay] * np.uint64(3) + word[stay])
        at = at + (((word ^ salt) * salt) >> np.uint64(63 - step % 48) & np.uint64(1)).astype(np.int64)
    return start, key
