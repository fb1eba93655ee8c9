"""Texts whose statistics stand apart from those of their language and source.

Each text becomes a vector of transformed statistics. Per group the minimum-covariance-determinant
estimate, mean and covariance of the most central three quarters, describes ordinary texts without
being drawn towards the odd ones; a text far from it by Mahalanobis distance is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from videorank.llm.frames import without

WHITE = " \t\n\x0b\f\r"
REPEATED = 8  # words of a passage that counts as repeated
CENTRAL = 0.75  # share of a group that its estimate rests on
STEPS = 3  # concentration steps; each lowers the determinant
SALTS = 16  # parts of a group when its estimate is joined to its rows
MEDIAN_CHI2 = 3.3567  # of four degrees of freedom
VECTOR = {"word_length": 0.08, "symbols": 0.1, "same_lines": 0.05, "repeats": 0.15}  # and the least spread that matters
_PAIRS = [(i, j) for i in range(len(VECTOR)) for j in range(i + 1)]


def text_statistics(documents: DataFrame, *, text_col: str = "text") -> DataFrame:
    """``documents`` with counts of each whole text; nulls are empty texts.

    ``n_words`` and ``word_chars`` count words (runs without ASCII white space) and their
    characters, ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines`` lines with a word that
    equal an earlier line, ``n_repeat_words`` words in passages of eight words that the text has
    twice or more.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.translate(line, WHITE, "") != "")
    words = F.array_remove(F.split(text, "[ \\t\\n\\x0B\\f\\r]+", -1), "")
    documents = without(documents, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").withColumns({
        "_words": F.transform(words, lambda word: F.xxhash64(word)),
        "word_chars": F.length(F.translate(text, WHITE, "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long"), "_lines": lines})
    passages = F.transform(F.sequence(F.lit(1), F.size("_words") - REPEATED + 1), lambda i: F.xxhash64(F.slice("_words", i, REPEATED)))
    documents = documents.withColumns({
        "n_words": F.size("_words").cast("long"), "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_passages": F.when(F.size("_words") >= REPEATED, passages).otherwise(F.array().cast("array<long>"))}).drop("_words", "_lines")
    # Equal passages stand together once sorted; most texts have none and skip this.
    ordered = F.array_sort(F.transform("_passages", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    some = F.size(F.array_distinct("_passages")) < F.size("_passages")
    documents = documents.withColumn("_sorted", F.when(some, ordered)).drop("_passages")
    same = lambda x, i: F.get(F.col("_sorted"), i)["hash"].eqNullSafe(x["hash"])
    again = F.filter("_sorted", lambda x, i: same(x, i - 1) | same(x, i + 1))
    documents = documents.withColumn("_at", F.array_sort(F.transform(again, lambda x: x["at"]))).drop("_sorted")
    covered = F.aggregate("_at", F.struct(F.lit(0).alias("words"), F.lit(-REPEATED).alias("last")), lambda done, at: F.struct(
        (done["words"] + F.least(F.lit(REPEATED), at - done["last"])).alias("words"), at.alias("last")))
    return documents.withColumn("n_repeat_words", F.coalesce(covered["words"], F.lit(0)).cast("long")).drop("_at")


def reject_outliers(statistics: DataFrame, *, language_col: str = "lang", source_col: str = "source",
                    usable: Column | None = None, least_group: int = 200, cutoff: float = 28.5) -> DataFrame:
    """``statistics`` (see :func:`text_statistics`) with ``distance`` (squared) and ``outlier``.

    An outlier's distance exceeds ``cutoff``, by default what one in 100,000 normal vectors exceeds.

    ``usable`` marks rows that may shape the estimates; all rows are judged. Sources with fewer than
    ``least_group`` usable rows in a language share that language's estimate, and such languages
    share one. Null languages and sources are groups of their own. Without any usable row nothing is
    an outlier. Repeated rows stay; columns named like the new ones are replaced.
    """
    rows = without(statistics, "distance", "outlier")
    words = F.greatest("n_words", F.lit(1))
    vector = [F.log((F.col("word_chars") + 1) / words), F.sqrt(F.col("n_symbols") / words),
              F.sqrt(F.col("n_dup_lines") / words), F.sqrt(F.col("n_repeat_words") / words)]
    usable = F.lit(True) if usable is None else F.coalesce(usable, F.lit(False))
    language, source = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (language_col, source_col))
    rows = rows.withColumns({"_language": language, "_source": source, "_usable": usable, **{f"_x{i}": x for i, x in enumerate(vector)}})
    rows = rows.withColumn("_salt", F.pmod(F.xxhash64(*[f"_x{i}" for i in range(len(vector))], "n_words"), F.lit(SALTS)).cast("int")).checkpoint()

    sizes = rows.groupBy("_language", "_source").agg(F.count_if("_usable").alias("rows")).checkpoint()
    languages = sizes.groupBy("_language").agg(F.sum("rows").alias("all"))
    group = F.when(F.col("rows") >= least_group, F.struct("_language", "_source")).when(
        F.col("all") >= least_group, F.struct("_language", F.lit(None).cast("string").alias("_source")))
    groups = sizes.join(languages, "_language").select("_language", "_source", F.xxhash64(group).alias("_group"))
    rows = _join(rows, groups, "_language", "_source").drop("_language", "_source").checkpoint()

    central = rows.where("_usable")
    start = central.groupBy("_group").agg(*[F.percentile_approx(f"_x{i}", 0.5).alias(f"_m{i}") for i in range(len(vector))])
    near = sum(((F.col(f"_x{i}") - F.col(f"_m{i}")) / least) ** 2 for i, least in enumerate(VECTOR.values()))
    measured = _join(central, start, "_group").withColumn("_d", near).drop(*[f"_m{i}" for i in range(len(vector))])
    for _ in range(STEPS):
        limits = measured.groupBy("_group").agg(F.percentile_approx("_d", CENTRAL, 1000).alias("_limit")).checkpoint()
        estimate = _estimate(_join(measured, limits, "_group").where("_d <= _limit")).checkpoint()
        measured = _distance(central, estimate)
    scale = measured.groupBy("_group").agg(F.greatest(F.percentile_approx("_d", 0.5, 1000) / MEDIAN_CHI2, F.lit(1.0)).alias("_scale"))
    judged = _join(_distance(rows, estimate), scale, "_group").withColumn("distance", F.col("_d") / F.col("_scale"))
    judged = judged.withColumn("outlier", F.coalesce(F.col("distance") > cutoff, F.lit(False)))
    return judged.drop("_d", "_scale", "_group", "_salt", "_usable", *[f"_x{i}" for i in range(len(vector))])


def _join(rows: DataFrame, groups: DataFrame, *keys: str) -> DataFrame:
    """Rows with their group's values; the largest group is spread over ``SALTS`` tasks."""
    return rows.join(groups.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))), [*keys, "_salt"], "left")


def _estimate(rows: DataFrame) -> DataFrame:
    """Per group the mean ``_m`` and the Cholesky factor ``_l`` of the covariance."""
    n = len(VECTOR)
    moments = rows.groupBy("_group").agg(*[F.avg(f"_x{i}").alias(f"_m{i}") for i in range(n)],
                                         *[F.covar_pop(f"_x{i}", f"_x{j}").alias(f"_c{i}{j}") for i, j in _PAIRS])
    least = list(VECTOR.values())
    for j in range(n):
        done = lambda i, k=j: sum((F.col(f"_l{i}{m}") * F.col(f"_l{k}{m}") for m in range(k)), F.lit(0.0))
        moments = moments.withColumn(f"_l{j}{j}", F.sqrt(F.greatest(F.col(f"_c{j}{j}") + least[j] ** 2 - done(j), F.lit(1e-9))))
        moments = moments.withColumns({f"_l{i}{j}": (F.col(f"_c{i}{j}") - done(i)) / F.col(f"_l{j}{j}") for i in range(j + 1, n)})
    return moments.select("_group", *[f"_m{i}" for i in range(n)], *[f"_l{i}{j}" for i, j in _PAIRS])


def _distance(rows: DataFrame, estimate: DataFrame) -> DataFrame:
    """Rows with ``_d``, the squared Mahalanobis distance from their group's estimate."""
    n = len(VECTOR)
    joined = _join(rows, estimate, "_group")
    for i in range(n):
        done = sum((F.col(f"_l{i}{j}") * F.col(f"_y{j}") for j in range(i)), F.lit(0.0))
        joined = joined.withColumn(f"_y{i}", (F.col(f"_x{i}") - F.col(f"_m{i}") - done) / F.col(f"_l{i}{i}"))
    return joined.withColumn("_d", sum(F.col(f"_y{i}") ** 2 for i in range(n))).select(*rows.columns, "_d")
