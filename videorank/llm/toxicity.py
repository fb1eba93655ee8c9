"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Nobody labels clean text here. The unlabelled texts hold a known share (the class prior) of toxic
ones, so the risk on clean text is the risk on unlabelled text less that share of the risk on toxic
text. That difference can't be negative for a true classifier; when it turns negative the model has
begun to memorise, and the step is taken back (non-negative positive-unlabelled learning).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, functions as F

from videorank.llm.frames import add_columns, sample_by_hash
from videorank.llm.words import word_blocks


class ToxicityModel(NamedTuple):
    """A linear model over the presence of words; a word is its 32-bit hash."""

    words: np.ndarray  # sorted
    weights: np.ndarray
    bias: float

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability that each text is toxic; a text without words gets the bias alone."""
        z = np.full(len(texts), self.bias)
        if len(self.words):
            maybe = np.zeros(1 << 16, dtype=bool)
            maybe[self.words & 0xFFFF] = True
            for block in word_blocks(texts, punctuation=False):
                h = _short(block.hash)
                hit = np.flatnonzero(maybe[h & 0xFFFF])
                at = np.minimum(np.searchsorted(self.words, h[hit]), len(self.words) - 1)
                same = self.words[at] == h[hit]
                found = np.unique(block.doc[hit][same] * len(self.words) + at[same])
                np.add.at(z, found // len(self.words), self.weights[found % len(self.words)])
        return _sigmoid(z)


def fit_toxicity(documents: DataFrame, toxic_ids: DataFrame, prior: float, *, id_col: str = "doc_id",
                 text_col: str = "text", max_toxic: int = 4000, max_unlabelled: int = 12000) -> ToxicityModel:
    """Learn from at most ``max_toxic`` confirmed texts and ``max_unlabelled`` others of ``documents``.

    ``toxic_ids`` holds the ids of confirmed toxic texts, ``prior`` the share of toxic texts among
    all. Both samples are the rows with the smallest id hashes. Null ids are left out. Without any
    confirmed or any unlabelled text the model gives every text the prior.
    """
    known = toxic_ids.select(F.col(id_col)).distinct()
    toxic = sample_by_hash(documents.select(id_col).join(known, id_col, "left_semi"), id_col, max_toxic)
    rest = sample_by_hash(documents, id_col, max_unlabelled)
    chosen = toxic.withColumn("_toxic", F.lit(1)).unionByName(rest.withColumn("_toxic", F.lit(0)))
    chosen = chosen.groupBy(id_col).agg(F.max("_toxic").alias("_toxic"))
    texts = documents.select(id_col, F.col(text_col).alias("_text")).join(F.broadcast(chosen), id_col)
    rows = add_columns(texts.select("_toxic", "_text"), "_text", "_words binary", _word_sets).select("_toxic", "_words").collect()
    sets = {row["_words"]: row["_toxic"] for row in sorted(rows, key=lambda r: (r["_toxic"], bytes(r["_words"])))}
    return train([np.frombuffer(w, dtype=np.uint32) for w in sets], np.array(list(sets.values()), dtype=bool), prior)


def score_toxicity(documents: DataFrame, model: ToxicityModel, *, text_col: str = "text",
                   threshold: float = 0.3) -> DataFrame:
    """``documents`` with ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    Whole texts count. Null and empty texts get the score of a text without any telling word.
    Repeated rows stay; columns named like the new ones are replaced.
    """
    def compute(texts: list[str | None]) -> list:
        scores = model.score(texts)
        return [scores, (scores >= threshold).astype(np.int32)]

    return add_columns(documents, text_col, "score double, predicted int", compute)


def train(sets: list[np.ndarray], toxic: np.ndarray, prior: float, steps: int = 400, rate: float = 0.05,
          decay: float = 1e-4) -> ToxicityModel:
    """Fit word weights to the sets of word hashes of toxic and unlabelled texts."""
    prior = float(np.clip(prior, 1e-4, 0.5))
    base = float(np.log(prior / (1 - prior)))
    first = np.array([hash(tuple(np.sort(s)[:4].tolist())) for s in sets], dtype=np.int64)
    _, keep = np.unique(np.stack([first, toxic.astype(np.int64)]), axis=1, return_index=True)  # one of each group of copies
    sets, toxic = [sets[i] for i in keep], toxic[keep]
    n1, n0 = int(toxic.sum()), int((~toxic).sum())
    if not n1 or not n0:
        return ToxicityModel(np.zeros(0, np.uint32), np.zeros(0), base)
    doc = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    words, word = np.unique(np.concatenate(sets), return_inverse=True)
    in_toxic = np.bincount(word, weights=toxic[doc], minlength=len(words))
    in_rest = np.bincount(word, minlength=len(words)) - in_toxic
    share = (in_toxic + in_rest) / (n1 + n0)
    z = (in_toxic / n1 - in_rest / n0) / np.sqrt(share * (1 - share) * (1 / n1 + 1 / n0) + 1e-12)
    telling = (np.abs(z) > 4) & (in_toxic + in_rest >= 4)
    column = np.cumsum(telling) - 1
    used = telling[word]
    doc, word, words = doc[used], column[word[used]], words[telling]
    weights, bias = np.zeros(len(words)), base
    mean, square = np.zeros(len(words) + 1), np.zeros(len(words) + 1)
    for step in range(1, steps + 1):
        p = _sigmoid(bias + np.bincount(doc, weights=weights[word], minlength=len(sets)))
        clean_risk = p[~toxic].mean() - prior * p[toxic].mean()  # the loss of calling clean text toxic is p
        bend = p * (1 - p)
        as_clean = np.where(toxic, -prior * bend / n1, bend / n0)
        slope = -as_clean if clean_risk < 0 else as_clean - np.where(toxic, prior * bend / n1, 0)
        grad = np.append(np.bincount(word, weights=slope[doc], minlength=len(words)) + decay * weights, slope.sum())
        mean, square = 0.9 * mean + 0.1 * grad, 0.99 * square + 0.01 * grad**2
        move = rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return ToxicityModel(words, weights, float(bias))


def _word_sets(texts: list[str | None]) -> list:
    sets = [b""] * len(texts)
    for block in word_blocks(texts, punctuation=False):
        pairs = np.unique(block.doc.astype(np.uint64) << np.uint64(32) | _short(block.hash))
        docs, starts = np.unique(pairs >> np.uint64(32), return_index=True)
        for i, part in zip(docs.tolist(), np.split(pairs.astype(np.uint32), starts[1:]), strict=True):
            sets[i] = part.tobytes()
    return [sets]


def _short(h: np.ndarray) -> np.ndarray:
    return h.astype(np.uint32)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))
