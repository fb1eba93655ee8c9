"""Numbers of tokens in texts under a byte-level BPE tokenizer, counted by Spark's own functions.

Byte-pair merges apply in the order in which they were learned, and one can only touch tokens that
earlier ones made. So a word's tokens follow from a single pass over those merges whose result
stands in the word; they are looked up by its substrings, once per distinct word.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, functions as F

from videorank.operators.skew import look_up

WORD = r"(?U)'(?:[stmd]|re|ve|ll)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LONGEST_WORD = 256  # bytes; longer ones count as a token per byte, which is never too few


def count_tokens(texts: DataFrame, tokenizer_path: str, *keys: str, text_col: str = "text") -> DataFrame:
    """``keys`` and ``tokens`` (long) for every text that isn't empty; ``keys`` identify a row of ``texts``."""
    merges, longest = _merges(texts.sparkSession, tokenizer_path)
    said = texts.select(*keys, F.explode(F.regexp_extract_all(text_col, F.lit(WORD), F.lit(0))).alias("word"))
    found = said.groupBy(*keys, "word").agg(F.count("*").alias("times"))

    held = said.groupBy("word").agg(F.count("*").alias("n")).checkpoint()
    words = held.select("word").withColumns({"hex": F.hex(F.encode("word", "utf-8")), "bytes": F.octet_length("word")})
    parts = F.flatten(F.transform(F.sequence(F.lit(0), F.col("bytes") - 2), lambda at: F.transform(
        F.sequence(F.lit(2), F.least(F.lit(longest), F.col("bytes") - at)), lambda n: F.substring("hex", at * 2 + 1, n * 2))))
    short = words.where(F.col("bytes").between(2, LONGEST_WORD)).select("word", "hex", F.explode(F.array_distinct(parts)).alias("merged"))
    own = short.join(F.broadcast(merges), "merged").groupBy("word", "hex").agg(F.array_sort(F.collect_list(F.struct("rank", "pair", "merged"))).alias("merges"))
    single = F.regexp_replace("hex", "(..)", "[$1]")
    tokens = F.aggregate("merges", single, lambda word, m: F.replace(word, m["pair"], F.concat(F.lit("["), m["merged"], F.lit("]"))))
    counts = own.select("word", F.length(F.regexp_replace(tokens, r"[^\[]", "")).alias("count"))

    counted = look_up(found, counts.checkpoint(), "word", counts=held)
    return counted.groupBy(*keys).agg(F.sum(F.col("times") * F.coalesce("count", F.octet_length("word"))).alias("tokens"))


def _merges(spark: SparkSession, path: str) -> tuple[DataFrame, int]:
    """The tokenizer's merges with their tokens in hexadecimal, and the bytes of the longest token."""
    with open(path, encoding="utf-8") as file:
        merges = json.load(file)["model"]["merges"]
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    other = [b for b in range(256) if b not in set(plain)]  # written as the characters from 256 on
    code = {chr(b): f"{b:02X}" for b in plain} | {chr(256 + i): f"{b:02X}" for i, b in enumerate(other)}
    rows = []
    for rank, merge in enumerate(merges):
        left, right = ("".join(map(code.__getitem__, part)) for part in (merge.split(" ") if isinstance(merge, str) else merge))
        rows.append((rank, f"[{left}][{right}]", left + right))
    return spark.createDataFrame(rows, "rank int, pair string, merged string"), max((len(r[2]) // 2 for r in rows), default=2)
