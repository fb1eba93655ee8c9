"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Two 64-bit fingerprints that differ in at most ``d`` bits, cut into ``m`` parts with tolerances that
add up to ``d - m + 1``, agree within its tolerance on one part at least. Parts group correlated bits
and get unequal tolerances, chosen by dynamic programming so that the estimated work is least.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import inf
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from videorank.llm.components import connected_components
from videorank.llm.frames import add_columns
from videorank.operators.skew import look_up

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
BLOCK_ROWS = 1024  # rows of a cell that are compared in one block
ROW_COST, PAIR_COST = 1000, 4  # nanoseconds to shuffle a row and to compare a pair


class Part(NamedTuple):
    """Some bits of the fingerprint; with ``flips`` each one is also looked up with any one bit flipped."""

    bits: tuple[int, ...]
    flips: int


def fingerprints(documents: DataFrame, *, text_col: str = "text", shingle_words: int = 4) -> DataFrame:
    """``documents`` with ``fingerprint`` (long): bit b is set if over half of the shingle hashes have it.

    Words are split at ASCII white space and lower-cased (A-Z). Shorter texts are one shingle; null
    and wordless texts have fingerprint 0.
    """
    return add_columns(documents, text_col, "fingerprint long",
                       lambda texts: [np.array([_fingerprint(t, shingle_words) for t in texts], dtype=np.int64)])


def near_duplicates(documents: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 4, max_bits: int = 4, sample_rows: int = 20000) -> DataFrame:
    """Each row's id, ``fingerprint`` and ``component_id``, the smallest id that links lead to.

    Fingerprints link if they differ in at most ``max_bits`` bits; equal ones do, those of wordless
    texts too. Every distinct fingerprint is compared; ``sample_rows`` of them only shape the search.
    Rows with a null id stay and take no part in the minimum.
    """
    docs = fingerprints(documents.select(id_col, F.col(text_col).alias("_text")), text_col="_text", shingle_words=shingle_words)
    docs = docs.select(id_col, "fingerprint").checkpoint()
    distinct = docs.groupBy("fingerprint").agg(F.min(id_col).alias("_first"), F.count(F.lit(1)).alias("n")).checkpoint()
    rows = distinct.count()
    sample = distinct.select("fingerprint").orderBy(F.xxhash64("fingerprint")).limit(sample_rows).toPandas()["fingerprint"].to_numpy(np.int64)
    near = connected_components(links(distinct.select("fingerprint"), choose_parts(sample, rows, max_bits), max_bits))
    named = distinct.join(near.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    named = named.select("fingerprint", "_first", F.coalesce("component", "fingerprint").alias("_component"))
    least = named.groupBy("_component").agg(F.min("_first").alias("component_id"), F.count(F.lit(1)).alias("n")).checkpoint()
    names = look_up(named.select("fingerprint", "_component"), least.drop("n"), "_component", counts=least.select("_component", "n"))
    found = look_up(docs, names.select("fingerprint", "component_id"), "fingerprint", counts=distinct.select("fingerprint", "n"))
    return found.select(id_col, "fingerprint", "component_id")


def links(distinct: DataFrame, parts: list[Part], max_bits: int) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct fingerprints that join the same ones as all links would.

    Fingerprints that share a part's value meet in a cell. A cell's links are thinned to a spanning
    forest before they leave the task. Cells of over ``BLOCK_ROWS`` rows are split into blocks, and
    every two blocks meet.
    """
    keys = F.explode(F.flatten(F.array(*[_cells(i, part) for i, part in enumerate(parts)])))
    cells = distinct.select("fingerprint", keys.alias("cell"))
    blocks = F.ceil(F.col("count") / BLOCK_ROWS).cast("int")
    large = cells.groupBy("cell").count().where(F.col("count") > BLOCK_ROWS).select("cell", blocks.alias("blocks"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    cells = (cells.join(large, "cell", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select(F.xxhash64("cell", F.least("own", "other"), F.greatest("own", "other")).alias("meeting"), "fingerprint"))
    cells = cells.repartition("meeting").sortWithinPartitions("meeting", "fingerprint")
    return cells.mapInArrow(lambda batches: _forests(batches, max_bits), "a long, b long")


def choose_parts(sample: np.ndarray, rows: int, max_bits: int) -> list[Part]:
    """The cheapest way to cut the fingerprints, by the pairs of ``sample`` that would meet.

    With one bit flipped on either side, values that differ in two bits meet, so a part's tolerance
    is -1 (unused), 0 or 2.
    """
    bits = (sample.view(np.uint64)[:, None] >> np.arange(64, dtype=np.uint64)) & np.uint64(1)
    order = _by_correlation(bits.astype(float))
    best, chosen = inf, [Part(tuple(range(64)), 0)]
    for m in range(1, max_bits + 2):
        cuts = np.array_split(order, m)
        costs = [{flips: _cost(bits[:, cut], rows, flips) for flips in (0, 1)} for cut in cuts]
        need = max_bits - m + 1
        plans: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}  # sum of (tolerance + 1) so far
        for cost in costs:
            after: dict[int, tuple[float, list[int]]] = {}
            for total, (spent, flips) in plans.items():
                for option, gain in ((-1, 0), (0, 1), (1, 3)):
                    at = min(total + gain, need + m)
                    price = spent + (cost[option] if option >= 0 else 0)
                    if price < after.get(at, (inf, []))[0]:
                        after[at] = (price, [*flips, option])
            plans = after
        price, flips = plans.get(need + m, (inf, []))
        if price < best:
            best, chosen = price, [Part(tuple(map(int, cut)), f) for cut, f in zip(cuts, flips, strict=True) if f >= 0]
    return chosen


def _by_correlation(bits: np.ndarray) -> np.ndarray:
    """The 64 positions in an order that keeps correlated bits together."""
    centred = bits - bits.mean(axis=0) if len(bits) else np.zeros((1, 64))
    scale = np.sqrt((centred**2).sum(axis=0)) + 1e-9
    related = np.abs(centred.T @ centred) / np.outer(scale, scale)
    order, rest = [0], set(range(1, 64))
    while rest:
        order.append(max(rest, key=lambda b: (related[b, order[-4:]].sum(), -b)))
        rest.remove(order[-1])
    return np.array(order)


def _cost(bits: np.ndarray, rows: int, flips: int) -> float:
    """Estimated nanoseconds for one part: keys to shuffle and pairs to compare."""
    width = bits.shape[1]
    values = (bits.astype(np.uint64) << np.arange(width, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
    if flips:
        values = np.concatenate([values, *[values ^ np.uint64(1 << i) for i in range(width)]])
    counts = np.unique(values, return_counts=True)[1].astype(float)
    n = max(len(bits), 2)
    meet = max((counts * (counts - 1)).sum() / (n * (n - 1)), (1 + flips * width) ** 2 / 2.0**width)
    return rows * (1 + flips * width) * ROW_COST + rows**2 / 2 * meet * PAIR_COST


def _cells(number: int, part: Part) -> F.Column:
    mask = sum(1 << b for b in part.bits)
    signed = lambda x: F.lit(x - (1 << 64) if x >> 63 else x).cast("long")
    value = F.col("fingerprint").bitwiseAND(signed(mask))
    values = [value, *[value.bitwiseXOR(signed(1 << b)) for b in part.bits if part.flips]]
    return F.array(*[F.struct(F.lit(number).alias("part"), v.alias("value")) for v in values])


def _fingerprint(text: str | None, shingle_words: int) -> int:
    words = text.encode("utf-8", "replace").translate(_LOWER).split() if text else []
    if not words:
        return 0
    line, digest = b" ".join(words), xxhash.xxh64_digest
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle_words, len(words)) - 1
    spans = list(zip(starts[: len(words) - last].tolist(), ends[last:].tolist(), strict=True))
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(spans), 1 << 14):
        hashes = b"".join([digest(line[a:b], 42) for a, b in spans[at : at + (1 << 14)]])
        counts += np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(spans)).tobytes(), "big", signed=True)


def _forests(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Spanning forests of the links within each meeting; rows come sorted by meeting."""
    meeting, value = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        meeting = np.concatenate((meeting, batch.column(0).to_numpy()))
        value = np.concatenate((value, batch.column(1).to_numpy()))
        cut = int(np.searchsorted(meeting == meeting[-1], True)) if len(meeting) else 0  # the last meeting may go on
        yield from _forest(meeting[:cut], value[:cut], max_bits)
        meeting, value = meeting[cut:], value[cut:]
    yield from _forest(meeting, value, max_bits)


def _forest(meeting: np.ndarray, value: np.ndarray, max_bits: int) -> Iterator[pa.RecordBatch]:
    at = 0
    while at < len(meeting):
        end = min(at + 8 * BLOCK_ROWS, len(meeting))
        if end < len(meeting):
            whole = int(np.searchsorted(meeting[at:end] == meeting[end], True)) + at if meeting[end - 1] == meeting[end] else end
            end = whole if whole > at else int(np.flatnonzero(np.append(meeting[end:] != meeting[at], True))[0]) + end
        m, v = meeting[at:end], value[at:end].view(np.uint64)
        root = np.arange(len(m))
        near: list[tuple[np.ndarray, np.ndarray]] = []
        live = np.arange(len(m))
        step = 1
        while len(live):
            live = live[live + step < len(m)]
            live = live[m[live] == m[live + step]]
            hit = live[np.bitwise_count(v[live] ^ v[live + step]) <= max_bits]
            near.append((hit, hit + step))
            step += 1
        a, b = (np.concatenate(x) for x in zip(*near)) if near else (root[:0], root[:0])
        while len(a):
            low = np.minimum(root[a], root[b])
            before = root.copy()
            np.minimum.at(root, root[a], low)
            np.minimum.at(root, root[b], low)
            while (root[root] != root).any():
                root = root[root]
            if (before == root).all():
                break
        child = np.flatnonzero(root != np.arange(len(m)))
        yield pa.RecordBatch.from_arrays([pa.array(value[at:end][child]), pa.array(value[at:end][root[child]])], names=["a", "b"])
        at = end
