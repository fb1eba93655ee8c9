"""Hard negatives: for each anchor and each of its positives, rows of other labels that score nearly as high.

Rows are scored by their inner product with the anchor. A task sorts its rows by length and cuts them
into buckets. From the least score that still matters to an anchor follows the least cosine, and from
that the range that a candidate's value may have in each coordinate. In a bucket whose sorted lists
cut these ranges short for the coordinates where the anchor is largest, only rows in all of
them are scored; in others, all rows are.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

CHUNK_ROWS = 1 << 16  # rows that a task holds at once
BUCKET_ROWS = 1 << 13
QUERY_BLOCK = 128  # queries scored against a whole bucket at once
FOCUS = 3  # coordinates whose ranges are intersected
SELECTIVE = 0.1  # share of a bucket's rows up to which a coordinate's range is worth looking up
LONGEST = 2.0**24.5  # scores of shorter vectors are exact in floating point, with room for a rank beside them


class Queries(NamedTuple):
    """Searches: the anchor's vector, id and label, whether rows need that label or another, and the range of scores."""

    vectors: np.ndarray
    anchor: np.ndarray  # row of ``vectors``
    ids: np.ndarray
    labels: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool


def hard_negatives(rows: DataFrame, is_anchor: Column, *, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding",
                   positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: float = 256.0, anchors_at_once: int = 10_000) -> DataFrame:
    """For each anchor and positive up to ``negatives`` rows of other labels, best first (``rank`` from 1).

    A component x counts as the integer ``floor(scale * x)``. An anchor's positives are the
    ``positives`` rows of its label with the greatest scores; a negative scores from ``least_percent``
    percent of the positive up to as much. Ties go to the smaller id. Returns ``anchor_id``, ``positive_id``,
    ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null id or label, a null vector, null or non-finite components take no part, nor do vectors
    longer than 2**24.5 after scaling. Of rows with one id the least counts. Shorter vectors end in
    zeros. ``anchors_at_once`` anchors at a time are searched for in all rows, so that memory doesn't
    grow with their number.
    """
    x = F.col(f"`{vector_col}`")
    whole = F.transform(x, lambda v: F.floor(F.lit(scale) * v.cast("double")).cast("double"))
    usable = F.forall(x, lambda v: F.coalesce(F.abs(v.cast("double")) < float("inf"), F.lit(False)))
    found = rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & x.isNotNull() & usable)
    found = found.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), whole.alias("vector"), is_anchor.alias("anchor"))
    found = found.where(F.aggregate("vector", F.lit(0.0), lambda a, v: a + v * v) < LONGEST**2)
    once = found.groupBy("id").agg(F.min(F.struct("label", F.col("vector").cast("array<int>").alias("vector"), "anchor")).alias("row"))
    table = once.select("id", "row.*").checkpoint()

    out = None
    blocks = -(-table.where("anchor").count() // anchors_at_once)
    for block in range(blocks):
        anchors = table.where(F.col("anchor") & (F.pmod(F.xxhash64("id"), F.lit(blocks)) == block)).select("id", "label", "vector").orderBy("id").toArrow()
        mined = _mine(table.select("id", "label", "vector"), anchors, positives, negatives, least_percent).checkpoint()
        out = mined if out is None else out.unionByName(mined)
    empty = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    return rows.sparkSession.createDataFrame([], empty) if out is None else out


def _mine(table: DataFrame, anchors: pa.Table, positives: int, negatives: int, least_percent: int) -> DataFrame:
    """The hard negatives of some anchors."""
    ids, labels = (anchors.column(i).to_numpy().astype(np.int64) for i in (0, 1))
    vectors = _matrix(anchors.column(2).combine_chunks())
    each = np.arange(len(ids))
    all_scores = np.full(len(ids), LONGEST**2)
    best = _search(table, Queries(vectors, each, ids, labels, -all_scores, all_scores, True), positives).checkpoint()

    pairs = best.select("query", F.col("score").alias("positive_score")).where("positive_score >= 0").distinct().orderBy("query", "positive_score").toArrow()
    of, score = (pairs.column(i).to_numpy().astype(np.int64) for i in (0, 1))
    low = -(-least_percent * score // 100)
    near = _search(table, Queries(vectors, of, ids[of], labels[of], low.astype(float), score.astype(float), False), negatives)

    spark = table.sparkSession
    asked = spark.createDataFrame(pa.table({"query": pa.array(np.arange(len(of))), "anchor": pa.array(of), "positive_score": pa.array(score)}))
    near = near.join(asked, "query").select("anchor", "positive_score", "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    known = spark.createDataFrame(pa.table({"anchor": pa.array(each), "anchor_id": pa.array(ids)}))
    chosen = best.select(F.col("query").alias("anchor"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")).join(known, "anchor")
    return chosen.join(near, ["anchor", "positive_score"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _search(table: DataFrame, queries: Queries, k: int) -> DataFrame:
    """The ``k`` best rows for each query: ``query`` (its number), ``rank``, ``id`` and ``score``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(queries.anchor), k)
        for ids, labels, vectors in _chunks(batches, queries.vectors.shape[1]):
            search_rows(queries, best, ids, labels, vectors)
        query, place = np.nonzero(best.scores > -np.inf)
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(best.ids[query, place]), pa.array(best.scores[query, place].astype(np.int64))],
                                         names=["query", "id", "score"])

    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return table.mapInArrow(run, "query long, id long, score long").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


class Best:
    """The best rows that each query has found so far: greatest scores first, then smallest ids."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.scores = np.full((queries, k), -np.inf)
        self.ids = np.full((queries, k), -1, dtype=np.int64)

    def add(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in a row of candidates for each of ``queries``."""
        scores, ids = np.hstack((self.scores[queries], scores)), np.hstack((self.ids[queries], ids))
        first = np.lexsort((ids, -scores), axis=1)[:, : self.k]
        self.scores[queries], self.ids[queries] = np.take_along_axis(scores, first, 1), np.take_along_axis(ids, first, 1)


def search_rows(queries: Queries, best: Best, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
    """Look for better rows than ``best`` has, in buckets of falling length."""
    lengths = np.sqrt((vectors**2).sum(axis=1))
    order = np.argsort(-lengths, kind="stable")
    own = np.sqrt((queries.vectors**2).sum(axis=1))
    unit = queries.vectors / np.maximum(own, 1)[:, None]
    focus = np.argsort(-np.abs(unit), axis=1, kind="stable")[:, :FOCUS]
    for at in range(0, len(order), BUCKET_ROWS):
        rows = order[at : at + BUCKET_ROWS]
        longest = lengths[rows[0]]
        rows = rows[np.argsort(ids[rows], kind="stable")]
        needed = np.maximum(queries.low, best.scores[:, -1])
        cosine = np.where(needed > 0, needed / np.maximum(own[queries.anchor] * longest, 0.5), -1.0)
        live = np.flatnonzero(cosine <= 1 + 1e-9)
        few: list[int] = []
        if len(live) and cosine[live].max() > 0:
            few = _search_lists(queries, best, live, cosine, unit, focus, ids[rows], labels[rows], vectors[rows], lengths[rows])
        _search_all(queries, best, np.setdiff1d(live, few), ids[rows], labels[rows], vectors[rows], own.max() * longest)


def _search_lists(queries: Queries, best: Best, live: np.ndarray, cosine: np.ndarray, unit: np.ndarray, focus: np.ndarray,
                  ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, lengths: np.ndarray) -> list[int]:
    """Answer the queries that the bucket's sorted coordinate lists leave few candidates for; returns their numbers."""
    values = vectors / np.maximum(lengths, 1)[:, None]
    angle = np.arccos(np.clip(cosine[live], -1, 1))[:, None]
    anchor = queries.anchor[live]
    middle = np.arccos(np.clip(np.take_along_axis(unit, focus, 1)[anchor], -1, 1))
    low, high = np.cos(np.minimum(middle + angle, np.pi)) - 1e-9, np.cos(np.maximum(middle - angle, 0)) + 1e-9
    first, last = np.zeros(low.shape, np.int64), np.zeros(low.shape, np.int64)
    lists = {}
    for f in np.unique(focus[anchor]).tolist():
        lists[f] = np.argsort(values[:, f], kind="stable")
        asks = focus[anchor] == f
        sorted_values = values[lists[f], f]
        first[asks], last[asks] = np.searchsorted(sorted_values, low[asks]), np.searchsorted(sorted_values, high[asks], side="right")
    few = np.flatnonzero((last - first).min(axis=1) <= SELECTIVE * len(ids))
    for i in few.tolist():
        query, wanted = live[i], focus[anchor[i]]
        narrow = int((last[i] - first[i]).argmin())
        rows = lists[int(wanted[narrow])][first[i, narrow] : last[i, narrow]]
        rows = rows[((values[rows][:, wanted] >= low[i]) & (values[rows][:, wanted] <= high[i])).all(axis=1)]
        scores = vectors[rows] @ queries.vectors[anchor[i]]
        fits = _fits(queries, np.array([query]), scores[None], ids[rows], labels[rows])[0]
        if fits.any():
            best.add(np.array([query]), scores[fits][None], ids[rows][fits][None])
    return live[few].tolist()


def _search_all(queries: Queries, best: Best, live: np.ndarray, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, greatest: float) -> None:
    """Score all rows of a bucket, which come in the order of their ids."""
    exact = np.float32 if greatest < 1 << 24 else np.float64
    columns = vectors.T.astype(exact)
    rank = np.arange(len(ids))[::-1]
    for at in range(0, len(live), QUERY_BLOCK):
        part = live[at : at + QUERY_BLOCK]
        scores = queries.vectors[queries.anchor[part]].astype(exact) @ columns
        keys = np.where(_fits(queries, part, scores, ids, labels), scores.astype(np.int64) * BUCKET_ROWS + rank, np.iinfo(np.int64).min)
        k = min(best.k, len(ids))
        keys = np.partition(keys, len(ids) - k, axis=1)[:, len(ids) - k :]
        found = keys > np.iinfo(np.int64).min
        best.add(part, np.where(found, keys // BUCKET_ROWS, -np.inf), np.where(found, ids[len(ids) - 1 - keys % BUCKET_ROWS], -1))


def _fits(queries: Queries, part: np.ndarray, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Which rows each query may return: other ones than the anchor, of the right label and with a score in range."""
    same = labels == queries.labels[part][:, None]
    inside = (scores >= queries.low[part][:, None]) & (scores <= queries.high[part][:, None])
    return (same == queries.same_label) & inside & (ids != queries.ids[part][:, None])


def _chunks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and vectors of about ``CHUNK_ROWS`` rows at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= CHUNK_ROWS:
            yield _arrays(held, width)
            held = []
    if held:
        yield _arrays(held, width)


def _arrays(batches: list[pa.RecordBatch], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    table = pa.Table.from_batches(batches)
    return table.column(0).to_numpy(), table.column(1).to_numpy(), _matrix(table.column(2).combine_chunks(), width)


def _matrix(vectors: pa.ListArray, width: int | None = None) -> np.ndarray:
    """The vectors as rows; what they lack of ``width`` is zero, and what they have beyond it is left out."""
    sizes = vectors.value_lengths().to_numpy()
    width = int(sizes.max(initial=0)) if width is None else width
    out = np.zeros((len(vectors), width))
    row = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[row[at < width], at[at < width]] = vectors.flatten().to_numpy()[at < width]
    return out
