"""The corpus pipeline over a small made-up corpus and an empty one."""

import random

from corpus_pipeline import drop_boilerplate, run

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "ru", "ta", "vo", "si") for b in ("ran", "del", "pos", "tik", "mur", "fen", "gol", "has")]
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def corpus(spark, folder, rows, items):
    documents = [(i, t, "en", f"s{i % 7 if i else 0}", len(t or "")) for i, t in rows]
    spark.createDataFrame(documents, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_documents_left_blank_go_and_blank_ones_stay(spark):
    rows = [(i, "\nshared line\n \t", "en", f"s{i}", 15) for i in range(6)] + [(9, " \n", "en", "s", 2), (10, None, "en", "s", None)]
    kept = {r["doc_id"]: (r["text"], r["n_chars"]) for r in drop_boilerplate(spark, spark.createDataFrame(rows, DOCUMENTS), "").collect()}
    assert kept == {0: ("\nshared line\n \t", 15), 9: (" \n", 2), 10: (None, None)}


def test_pipeline_keeps_clean_text_once(spark, workdir):
    rng = random.Random(7)
    prose = lambda n: ". ".join(" ".join(rng.choice(WORDS) for _ in range(9)).capitalize() for _ in range(n)) + "."
    item = " ".join(rng.choice(WORDS) for _ in range(25))
    rows = [(i, f"{prose(12)}\nSubscribe to our letter.") for i in range(1, 200)]
    rows += [(300, rows[4][1]), (301, f"{prose(5)} {item} {prose(5)}"), (302, "%%% ### " * 60), (303, None), (304, "")]
    packed = run(spark, corpus(spark, workdir("corpus"), rows, [(1, item)])).toPandas()
    assert set(range(1, 200)) - set(packed.doc_id) == set()
    assert not {300, 301, 302, 303, 304} & set(packed.doc_id)
    assert (packed.groupby("doc_id").length.sum() == packed.groupby("doc_id").doc_tokens.first()).all()


def test_pipeline_of_an_empty_corpus(spark, workdir):
    assert run(spark, corpus(spark, workdir("none"), [], [])).count() == 0
