"""Packing of documents into token windows, each filled with lexically related text.

Documents are sorted by their most telling tokens and cut into shards. Each shard builds a BM25
inverted index of the document ends that don't fill a window by themselves. One of them seeds a
window, and the index returns its best unused neighbours, which fill the window one after another.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

K1, B = 1.2, 0.75  # BM25's saturation of repeated terms and its length normalisation
SHARD_DOCUMENTS, SHARD_TOKENS = 2048, 4 << 20
# What byte-level tokenizers split texts by before they merge.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LONG_BLANK = 50_000  # characters of white space in one run; tiktoken can't take much more


class TextEncoder:
    """Token ids of whole texts.

    Byte-level BPE files, which most tokenizers are, are encoded by tiktoken: it finds the same ids in a
    fraction of the time. Other tokenizers, and texts that name a special token, take the tokenizer's own library.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.fast = byte_level_encoding(spec)
        self.special = [t["content"] for t in spec["added_tokens"]]

    def encode(self, texts: list[str | None], end_id: int) -> list[bytes]:
        """The ids of each text and then ``end_id``, as bytes of ``dtype``; nulls are empty texts."""
        kind = np.dtype(self.dtype).char
        end = array(kind, [end_id]).tobytes()
        return [array(kind, self._ids(text or "")).tobytes() + end for text in texts]

    def _ids(self, text: str) -> list[int]:
        blank = len(text) > LONG_BLANK and re.search(rf"\s{{{LONG_BLANK}}}", text)
        if self.fast is None or blank or any(s in text for s in self.special):
            return self.tokenizer.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


def byte_level_encoding(spec: dict) -> tiktoken.Encoding | None:
    """The encoding of a tokenizer file's content if it is byte-level BPE that merges in the order of its ids, else None."""
    model, split = spec["model"], spec["pre_tokenizer"] or {}
    plain = not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "byte_fallback", "ignore_merges"))
    if model["type"] != "BPE" or not plain or spec["normalizer"] or split.get("type") != "ByteLevel" or split["add_prefix_space"] or not split.get("use_regex", True):
        return None
    vocabulary = model["vocab"]
    merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if merged != sorted(merged):
        return None
    # Such files write each byte as one printable character: itself, or else the next one from U+0100 on.
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"] for t in spec["added_tokens"]}
    ranks = {bytes(byte[c] for c in token): i for token, i in vocabulary.items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


@lru_cache(maxsize=1)
def text_encoder(path: str) -> TextEncoder:
    """One encoder per worker, which outlives a task."""
    return TextEncoder(path)


class Piece(NamedTuple):
    """Tokens ``start`` to ``start + length`` of a document, at ``offset`` of a sequence."""

    document: int
    start: int
    length: int
    sequence: int
    offset: int


def pack_documents(documents: DataFrame, tokenizer_path: str, *, id_col: str = "doc_id", text_col: str = "text",
                   window: int = 1024, end_id: int = 0, query_terms: int = 32) -> DataFrame:
    """Pack all ``documents`` into sequences of at most ``window`` tokens.

    Returns one row per piece: the document's id, ``start`` and ``length`` in its tokens, ``ids``
    (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.
    ``end_id`` closes each document. Every token lies in one piece. All sequences are full except
    for a few per shard, whose lengths are powers of two. Null and empty texts consist of
    ``end_id``; repeated rows are packed each. ``query_terms`` is the number of a seed's most
    telling tokens that its neighbours are searched by.
    """
    vocabulary = Tokenizer.from_file(tokenizer_path).get_vocab_size()
    dtype = np.uint16 if vocabulary <= 1 << 16 else np.uint32
    id_type = documents.schema[id_col].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_path)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(encoder.encode(batch.column(1).to_pylist(), end_id), pa.binary())], names=["id", "tokens"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(vocabulary + 1, dtype=np.int64)
        for batch in batches:
            for tokens in batch.column(0).to_pylist():
                found[np.unique(np.frombuffer(tokens, dtype))] += 1
            found[vocabulary] += batch.num_rows
        seen = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(found[seen])], names=["token", "documents"])

    encoded = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(encode, f"id {id_type}, tokens binary").checkpoint()
    counts = encoded.select("tokens").mapInArrow(count, "token long, documents long").groupBy("token").agg(F.sum("documents").alias("documents"))
    frequency = np.zeros(vocabulary + 1)
    for row in counts.collect():  # one row per token of the vocabulary at most
        frequency[row["token"]] = row["documents"]
    idf = np.log1p((frequency[-1] - frequency[:-1] + 0.5) / (frequency[:-1] + 0.5))

    def topic(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [_topic(np.frombuffer(t, dtype), idf) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.int64())], names=["id", "tokens", "topic"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 40
        for ids, tokens in _shards(batches, dtype):
            pieces = pack_shard(tokens, idf, window, query_terms)
            for at in range(0, len(pieces), 4096):
                part = pieces[at : at + 4096]
                yield pa.RecordBatch.from_arrays([
                    ids.take(pa.array([p.document for p in part])), pa.array([p.start for p in part], pa.int64()),
                    pa.array([p.length for p in part], pa.int64()),
                    pa.array([tokens[p.document][p.start : p.start + p.length].astype("<u4").tobytes() for p in part], pa.binary()),
                    pa.array([len(tokens[p.document]) for p in part], pa.int64()),
                    pa.array([sequence + p.sequence for p in part], pa.int64()), pa.array([p.offset for p in part], pa.int64()),
                ], names=["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            sequence += len(pieces)

    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sharded = (encoded.mapInArrow(topic, f"id {id_type}, tokens binary, topic long")
               .repartitionByRange(partitions, "topic", F.xxhash64("id")).sortWithinPartitions("topic", F.xxhash64("id")))
    packed = sharded.select("id", "tokens").mapInArrow(
        pack, f"id {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
    return packed.withColumnRenamed("id", id_col)


def pack_shard(documents: list[np.ndarray], idf: np.ndarray, window: int, query_terms: int) -> list[Piece]:
    """Pieces that hold every token of ``documents`` once."""
    pieces: list[Piece] = []
    sequence = 0
    start = np.array([len(d) // window * window for d in documents])
    left = np.array([len(d) for d in documents]) - start
    for i, full in enumerate(start.tolist()):
        for at in range(0, full, window):
            pieces.append(Piece(i, at, window, sequence, 0))
            sequence += 1
    index = _Index([d[s:] for d, s in zip(documents, start.tolist(), strict=True)], idf, query_terms)
    room, total, seed = window, int(left.sum()), 0
    while total >= window:
        while not left[seed]:
            seed += 1
        scores, taken = index.scores(seed), seed
        scores[left == 0] = -1
        while room:
            length = min(room, int(left[taken]))
            pieces.append(Piece(taken, int(start[taken]), length, sequence, window - room))
            start[taken] += length
            left[taken] -= length
            room -= length
            total -= length
            if not left[taken]:
                scores[taken] = -1
            if room:
                taken = int(scores.argmax())
        sequence, room = sequence + 1, window
    size, room = 0, 0
    for i in np.flatnonzero(left).tolist():  # less than a window: sequences of 512, 256, ... tokens
        while left[i]:
            if not room:
                size = room = 1 << (total.bit_length() - 1)
            length = min(room, int(left[i]))
            pieces.append(Piece(i, int(start[i]), length, sequence, size - room))
            start[i] += length
            left[i] -= length
            room -= length
            total -= length
            sequence += not room
    return pieces


class _Index:
    """A BM25 inverted index; each query is one of its own documents."""

    def __init__(self, documents: list[np.ndarray], idf: np.ndarray, query_terms: int):
        lengths = np.array([len(d) for d in documents])
        cells, found = np.unique(np.repeat(np.arange(len(documents)), lengths) * len(idf) + np.concatenate(documents).astype(np.int64), return_counts=True)
        document, term = cells // len(idf), cells % len(idf)
        norm = K1 * (1 - B + B * lengths / max(lengths.mean(), 1))
        weight = idf[term] * found * (K1 + 1) / (found + norm[document])
        best = np.lexsort((-weight, document))
        first = np.searchsorted(document, np.arange(len(documents) + 1))
        self.queries = [term[best[a : min(a + query_terms, b)]] for a, b in zip(first[:-1], first[1:], strict=True)]
        by_term = np.argsort(term, kind="stable")
        self.postings, self.weights = document[by_term], weight[by_term]
        self.terms = np.searchsorted(term[by_term], np.arange(len(idf) + 1))

    def scores(self, seed: int) -> np.ndarray:
        """How well each document answers the seed's query; 0 without a common term."""
        scores = np.zeros(len(self.queries))
        for term in self.queries[seed].tolist():
            part = slice(self.terms[term], self.terms[term + 1])
            scores[self.postings[part]] += self.weights[part]
        return scores


def _topic(tokens: np.ndarray, idf: np.ndarray) -> int:
    """A sort key that brings documents with the same most telling tokens together."""
    terms, found = np.unique(tokens, return_counts=True)
    weight = idf[terms] * found / (found + K1)
    first = int(weight.argmax())
    weight[first] = -1
    return int(terms[first]) << 31 | int(terms[weight.argmax()])


def _shards(batches: Iterator[pa.RecordBatch], dtype: type) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    ids, tokens, size = [], [], 0
    for batch in batches:
        for i, raw in enumerate(batch.column(1).to_pylist()):
            ids.append(batch.column(0)[i])
            tokens.append(np.frombuffer(raw, dtype))
            size += len(tokens[-1])
            if len(ids) >= SHARD_DOCUMENTS or size >= SHARD_TOKENS:
                yield pa.array(ids, batch.schema[0].type), tokens
                ids, tokens, size = [], [], 0
    if ids:
        yield pa.array(ids, batch.schema[0].type), tokens
