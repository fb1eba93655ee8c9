"""Text quality from overlapping rules of thumb, without any labelled text.

Several labellers each call a text good or bad, or abstain. Expectation-maximisation over the counts
of their vote patterns estimates how often each is right, and so how likely a text with a given
pattern is good. Those posteriors are the targets of a linear scorer over hashed word shapes, which
also judges texts on which the labellers are silent or at odds.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, functions as F

from videorank.llm.frames import add_columns, sample_by_hash
from videorank.llm.words import WordBlock, mix, span_hashes, word_blocks

ABSTAIN, GOOD, BAD = 0, 1, 2
FEATURES = 1 << 12

#: name: (a text with up to this share of such words is good, one from this share on is bad)
LABELLERS = {
    "signs": (None, 0.25),  # words that hold one of # * $ % & | < >
    "doubled_signs": (None, 0.25),  # words that end in two signs or more
    "not_plain": (0.1, 0.5),  # words other than letters with at most one sign after them
    "no_letters": (None, 0.2),
    "repeats_last_word": (None, 0.15),
    "repeats_recent_word": (None, 0.35),  # one of the three words before
    "commonest_word": (None, 0.4),
    "repeated_pairs": (0.1, 0.5),  # word pairs that occur earlier in the text
}
MIN_WORDS = 8  # below it the labellers abstain

_CLASS = np.array([ord("a") if c >= 128 or chr(c).isalpha() else ord("0") if chr(c).isdigit() else c for c in range(256)], dtype=np.uint64)
_SIGNS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", dtype=np.uint8))
_LETTER = np.array([c >= 128 or chr(c).isalpha() for c in range(256)])


class QualityModel(NamedTuple):
    """A linear scorer over the shares of hashed word shapes, and what the labellers are worth."""

    weights: np.ndarray
    bias: float
    accuracies: dict[str, float]  # how often each labeller is right when it votes

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability that each text is good; a text without words gets 0."""
        scores = np.zeros(len(texts))
        for docs, shares, _ in _describe(texts):
            scores[docs] = _sigmoid(self.bias + shares.dot(self.weights))
        return scores


class _Shares(NamedTuple):
    """Rows of sparse features."""

    row: np.ndarray
    feature: np.ndarray
    value: np.ndarray
    rows: int

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights=self.value * weights[self.feature], minlength=self.rows)


def fit_quality(documents: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                max_training_rows: int = 20000) -> QualityModel:
    """Weigh the labellers over all of ``documents`` and fit the scorer.

    The scorer learns from the ``max_training_rows`` rows with the smallest id hashes; the vote
    counts cover every row. Null and empty texts have no votes. An empty table gives a scorer that
    calls every text with words good.
    """
    votes = add_columns(documents.select(F.col(text_col).alias("_text")), "_text", "_votes int", lambda t: [_votes(t)])
    counts = {r["_votes"]: r["count"] for r in votes.groupBy("_votes").count().collect()}  # 3**labellers rows at most
    counts.pop(0, None)  # nobody voted
    posterior, accuracies = weigh_labellers(counts)
    chosen = F.broadcast(sample_by_hash(documents, id_col, max_training_rows))
    texts = documents.select(id_col, F.col(text_col).alias("_text")).join(chosen, id_col).select("_text")
    rows = add_columns(texts, "_text", "_votes int, _features binary, _shares binary", _packed).drop("_text").collect()
    rows = sorted((r for r in rows if r["_votes"] in posterior), key=lambda r: (r["_votes"], bytes(r["_features"]), bytes(r["_shares"])))
    if not rows:
        return QualityModel(np.zeros(FEATURES), 1.0, accuracies)
    lengths = [len(r["_features"]) // 2 for r in rows]
    shares = _Shares(np.repeat(np.arange(len(rows)), lengths), np.frombuffer(b"".join(r["_features"] for r in rows), np.uint16),
                     np.frombuffer(b"".join(r["_shares"] for r in rows), np.float32).astype(float), len(rows))
    weights, bias = _fit_linear(shares, np.array([posterior[r["_votes"]] for r in rows]))
    return QualityModel(weights, bias, accuracies)


def score_quality(documents: DataFrame, model: QualityModel, *, text_col: str = "text",
                  threshold: float = 0.5) -> DataFrame:
    """``documents`` with ``quality_score`` (0 to 1) and ``good`` (from ``threshold`` on).

    Null and empty texts score 0 and aren't good. Repeated rows stay; columns named like the new
    ones are replaced.
    """
    def compute(texts: list[str | None]) -> list:
        scores = model.score(texts)
        return [scores, scores >= threshold]

    return add_columns(documents, text_col, "quality_score double, good boolean", compute)


def weigh_labellers(counts: dict[int, int], steps: int = 200) -> tuple[dict[int, float], dict[str, float]]:
    """Each vote pattern's probability of being good, and each labeller's accuracy when it votes.

    ``counts`` has the texts per pattern; a pattern is the votes as digits to base 3. Labellers are
    taken as independent given the text's true class and as better than chance: no vote speaks for
    the other class. Abstaining tells nothing. The share of good texts is taken from those that no
    labeller calls bad, as votes alone can't tell a rarer class from a less accurate labeller.
    """
    n = len(LABELLERS)
    if not counts:
        return {}, dict.fromkeys(LABELLERS, 0.5)
    patterns = np.array(sorted(counts))
    weight = np.array([counts[p] for p in patterns.tolist()], dtype=float)
    votes = patterns[:, None] // 3 ** np.arange(n) % 3
    says = {vote: (votes == vote).astype(float) for vote in (GOOD, BAD)}
    good = np.where(says[BAD].any(axis=1), 0.1, 0.9)
    balance = np.log((weight @ (good > 0.5) + 1) / (weight @ (good < 0.5) + 1))
    for _ in range(steps):
        in_good, in_bad = weight * good, weight * (1 - good)
        odds = np.full(len(patterns), balance)
        for vote, side in ((GOOD, 1), (BAD, -1)):
            tells = np.log((in_good @ says[vote] + 0.5) / (in_good.sum() + 1)) - np.log((in_bad @ says[vote] + 0.5) / (in_bad.sum() + 1))
            odds += says[vote] @ (side * np.maximum(side * tells, 0))
        good = _sigmoid(odds)
    right = (weight * good) @ says[GOOD] + (weight * (1 - good)) @ says[BAD]
    accuracy = (right + 1) / (weight @ (votes > 0) + 2)
    return dict(zip(patterns.tolist(), good.tolist())), dict(zip(LABELLERS, accuracy.tolist()))


def _describe(texts: list[str | None]) -> Iterator[tuple[np.ndarray, _Shares, np.ndarray]]:
    """For each block of texts: their positions, hashed features and vote patterns."""
    for block in word_blocks(texts):
        docs, row, words = np.unique(block.doc, return_inverse=True, return_counts=True)
        if not len(docs):
            continue
        h, n = block.hash, len(block.hash)
        salt = row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)

        def share(flags: np.ndarray) -> np.ndarray:
            return np.bincount(row, weights=flags, minlength=len(docs)) / words

        def count(kind: np.ndarray, end: np.ndarray) -> np.ndarray:
            total = np.concatenate(([0], np.cumsum(kind[block.text])))
            return total[end] - total[block.start]

        def repeats(back: int) -> np.ndarray:
            same = np.zeros(n, dtype=bool)
            same[back:] = (h[back:] == h[:-back]) & (row[back:] == row[:-back])
            return same

        last = repeats(1)
        recent = last | repeats(2) | repeats(3)
        _, word, found = np.unique(mix(h + salt), return_inverse=True, return_counts=True)
        commonest = np.zeros(len(docs))
        np.maximum.at(commonest, row, found[word])
        pair_again = np.ones(n, dtype=bool)
        pair_again[1 + np.unique(mix(h[1:] * np.uint64(3) + h[:-1] + salt[1:]), return_index=True)[1]] = False
        pair_again[np.searchsorted(row, np.arange(len(docs)))] = False
        length = block.end - block.start
        doubled = (length > 1) & ~_LETTER[block.text[block.end - 1]] & ~_LETTER[block.text[block.end - 2]]
        measured = np.stack([
            share(count(_SIGNS, block.end) > 0), share(doubled), share(count(_LETTER, block.end - 1) < length - 1),
            share(count(_LETTER, block.end) == 0), share(last), share(recent), commonest / words, share(pair_again)])
        good = np.array([-1 if limit is None else limit for limit, _ in LABELLERS.values()])[:, None]
        bad = np.array([limit for _, limit in LABELLERS.values()])[:, None]
        votes = np.where(measured <= good, GOOD, np.where(measured >= bad, BAD, ABSTAIN))
        votes = np.where(words < MIN_WORDS, ABSTAIN, votes)

        habit = last * 1 + recent * 2 + pair_again * 4
        shape = mix(_shapes(block) + habit.astype(np.uint64)) % np.uint64(FEATURES)
        cells, found = np.unique(row * FEATURES + shape.astype(np.int64), return_counts=True)
        of = cells // FEATURES
        yield docs, _Shares(of, cells % FEATURES, found / words[of], len(docs)), 3 ** np.arange(len(LABELLERS)) @ votes


def _shapes(block: WordBlock) -> np.ndarray:
    """A hash of each word's shape: letters become one a, digits one 0, runs of a sign one sign."""
    kind = _CLASS[block.text]
    kept = np.ones(len(kind), dtype=bool)
    kept[1:] = kind[1:] != kind[:-1]
    kept[block.start] = True
    before = np.concatenate(([0], np.cumsum(kept)))
    return span_hashes(kind[kept], before[block.start], before[block.end])


def _votes(texts: list[str | None]) -> np.ndarray:
    votes = np.zeros(len(texts), dtype=np.int32)
    for docs, _, found in _describe(texts):
        votes[docs] = found
    return votes


def _packed(texts: list[str | None]) -> list:
    votes, features, shares = np.zeros(len(texts), dtype=np.int32), [b""] * len(texts), [b""] * len(texts)
    for docs, cells, found in _describe(texts):
        votes[docs] = found
        cuts = np.searchsorted(cells.row, np.arange(1, len(docs)))
        for i, f, v in zip(docs.tolist(), np.split(cells.feature.astype(np.uint16), cuts),
                           np.split(cells.value.astype(np.float32), cuts), strict=True):
            features[i], shares[i] = f.tobytes(), v.tobytes()
    return [votes, features, shares]


def _fit_linear(shares: _Shares, target: np.ndarray, steps: int = 300, rate: float = 0.3,
                decay: float = 1e-5) -> tuple[np.ndarray, float]:
    """Logistic regression on soft targets, both classes weighing the same."""
    weight = np.where(target > 0.5, 0.5 / max(target.sum(), 1), 0.5 / max((1 - target).sum(), 1))
    weights, bias = np.zeros(FEATURES), 0.0
    square = np.full(FEATURES + 1, 1e-8)
    for _ in range(steps):
        slope = (_sigmoid(bias + shares.dot(weights)) - target) * weight
        grad = np.append(np.bincount(shares.feature, weights=slope[shares.row] * shares.value, minlength=FEATURES) + decay * weights, slope.sum())
        square += grad**2
        move = rate * grad / np.sqrt(square)
        weights, bias = weights - move[:-1], bias - move[-1]
    return weights, float(bias)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))
