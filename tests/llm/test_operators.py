"""The text-preparation operators against plain Python over small made-up rows, odd ones included."""

import hashlib
import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import keep_one_of_each
from videorank.llm.chat import chat_windows, conversation_digests
from videorank.llm.components import connected_components
from videorank.llm.decontamination import RECALL, BenchmarkIndex, find_benchmark_passages
from videorank.llm.html_text import extract_text, main_text
from videorank.llm.line_dedup import drop_shared_lines
from videorank.llm.outliers import reject_outliers, text_statistics
from videorank.llm.packing import TextEncoder, pack_documents
from videorank.llm.quality import fit_quality, score_quality
from videorank.llm.simhash import choose_parts, near_duplicates
from videorank.llm.token_counts import count_tokens
from videorank.llm.toxicity import fit_toxicity, score_toxicity
from videorank.llm.url_templates import judge_urls

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "ru", "ta", "vo", "si") for b in ("ran", "del", "pos", "tik", "mur", "fen", "gol", "has")]
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def prose(rng, words):
    """Invented running text: sentences of about ten words."""
    return " ".join(rng.choice(WORDS) + (". " if rng.random() < 0.1 else "").strip() for _ in range(words))


@pytest.fixture(scope="module")
def documents(spark):
    """Prose, copies, a null, an empty and a very long text, a repeated row, and columns whose names clash with results."""
    rng = random.Random(5)
    texts = [prose(rng, rng.randrange(30, 200)) for _ in range(300)]
    texts += [texts[3], texts[3] + " end", None, "", " \n\t", prose(rng, 40000)]
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 6}", 1.5, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[7]], "doc_id long, text string, lang string, source string, Score double, fingerprint string").cache()


def test_simhash_groups_equal_all_pairs(documents):
    found = near_duplicates(documents).collect()
    values = {r["doc_id"]: np.uint64(r["fingerprint"] % 2**64) for r in found}
    root = {i: i for i in values}
    for _ in range(len(values)):
        after = {i: min(root[j] for j in values if int(values[i] ^ values[j]).bit_count() <= 4) for i in values}
        if after == root:
            break
        root = after
    assert len(found) == documents.count() and {r["doc_id"]: r["component_id"] for r in found} == root


def test_simhash_parts_find_every_pair_within_the_distance():
    rng = np.random.default_rng(2)
    for rows in (10**5, 10**9):
        parts = choose_parts(rng.integers(-(2**63), 2**63 - 1, 2000), rows, 4)
        assert sorted(b for p in parts for b in p.bits) == sorted({b for p in parts for b in p.bits})
        for _ in range(500):
            changed = set(rng.choice(64, 4, replace=False).tolist())
            assert any(len(changed & set(p.bits)) <= 2 * p.flips for p in parts)


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 160)}}


def test_packing_keeps_every_token_once(documents):
    pieces = pack_documents(documents.where("doc_id <> 7"), TOKENIZER).toPandas()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for doc, own in pieces.sort_values("start").groupby("doc_id"):
        text = documents.where(F.col("doc_id") == doc).first()["text"] if doc in (3, 302, 303, 305) else None
        assert own.length.sum() == own.doc_tokens.iloc[0] and (own.start == own.length.cumsum() - own.length).all()
        if text is not None or doc == 302:
            assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
    placed = pieces.sort_values(["sequence_id", "offset"])
    assert (placed.offset == placed.groupby("sequence_id").length.cumsum() - placed.length).all()
    sizes = placed.groupby("sequence_id").length.sum()
    assert all(size <= 1024 and size & (size - 1) == 0 for size in sizes)


def test_texts_encode_as_by_the_tokenizers_library():
    encoder, tokenizer, rng = TextEncoder(TOKENIZER), Tokenizer.from_file(TOKENIZER), random.Random(1)
    for _ in range(300):
        text = "".join(rng.choice([" ", "  ", "\n", "\t", "a", "The", "é", "'s", "12", "<|endoftext|>", "\x1c", "\r\n"]) for _ in range(9))
        assert np.frombuffer(encoder.encode([text], 0)[0], encoder.dtype).tolist() == tokenizer.encode(text, add_special_tokens=False).ids + [0]
    long = " " * 5_000_000 + "x"
    assert encoder.fast and np.frombuffer(encoder.encode([long], 0)[0], encoder.dtype).tolist() == tokenizer.encode(long).ids + [0]
    other = TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert other.fast is None and len(other.encode(["some words", None], 0)) == 2


def test_quality_tells_junk_from_prose(spark, documents):
    rng = random.Random(8)
    junk = [" ".join(w + "%%%" for w in prose(rng, 60).split()) for _ in range(30)] + [" ".join([rng.choice(WORDS)] * 50) for _ in range(30)]
    both = documents.select("doc_id", "text").union(spark.createDataFrame([(1000 + i, t) for i, t in enumerate(junk)], "doc_id long, text string"))
    found = {r["doc_id"]: r["good"] for r in score_quality(both, fit_quality(both)).collect()}
    assert all(found[i] for i in range(300)) and not any(found[i] for i in (302, 303, 304)) and not any(found[1000 + i] for i in range(60))


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(4)
    rows = []
    for i in range(900):  # made-up insults mark the toxic texts
        words = prose(rng, 80).split()
        if i % 9 == 0:
            words[10], words[40] = rng.sample(["zorgon", "blarg", "fnord!"], 2)
        rows.append((i, " ".join(words)))
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    model = fit_toxicity(texts.where("doc_id < 700"), spark.range(0, 700, 9).toDF("doc_id"), 1 / 9)
    found = score_toxicity(texts.where("doc_id >= 700"), model).collect()
    assert np.mean([r["predicted"] == (r["doc_id"] % 9 == 0) for r in found]) > 0.97
    empty = score_toxicity(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string"), model).collect()
    assert all(0 <= r["score"] < 0.3 for r in empty)


def test_benchmark_passages_with_changed_words(spark, documents):
    rng = random.Random(6)
    items = [[f"q{rng.randrange(9999)}" for _ in range(30)] for _ in range(20)]
    benchmark = spark.createDataFrame([*[(i, " ".join(w)) for i, w in enumerate(items)], (98, None), (99, "too short")], "item_id int, text string")
    rows = []
    for i, words in enumerate(items):
        changed = list(words)
        for at in rng.sample(range(30), i % 7):
            changed[at] = "other"
        rows.append((i, prose(rng, 50) + " " + ", ".join(changed).upper() + " " + prose(rng, 50)))
    both = documents.select(F.col("doc_id") + 1000, "text").union(spark.createDataFrame(rows, "doc_id long, text string")).toDF("doc_id", "text")
    found = {(r["doc_id"], p["item"], p["edits"]) for r in find_benchmark_passages(both, benchmark, items_at_once=7).collect() for p in r["passages"]}
    assert found == {(i, str(i), i % 7) for i in range(20)}


def test_heavily_changed_long_passages_are_found():
    rng = random.Random(60)
    items = [[f"q{rng.randrange(3000)}" for _ in range(60)] for _ in range(400)]
    texts = []
    for words in items:
        changed = list(words)
        for at in rng.sample(range(60), 12):
            changed[at] = "other"
        texts.append(prose(rng, 20) + " " + " ".join(changed) + " " + prose(rng, 20))
    found = BenchmarkIndex([str(i) for i in range(400)], [" ".join(w) for w in items], 0.2, 8).search(texts)
    assert sum(any(p["item"] == str(i) for p in found[i]) for i in range(400)) >= RECALL * 400


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    rng = random.Random(12)
    a, b, c, d = (prose(rng, 80) for _ in range(4))
    rows = [(1, a), (1, a), (2, a), (None, a), (None, b), (None, b), (3, c), (3, d)]
    kept = keep_one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, a), (None, b), (3, c), (3, d)], key=str)


def test_lines_of_many_sites_stay_once(spark):
    line, rare = "all rights reserved by us", "seen on four sites only"
    rows = [(i, f"own text number {i} here\n{line}\n{rare if i < 4 else 'x'}\n\nhi", f"s{i}") for i in range(6)] + [(9, None, None), (10, "", "s1")]
    found = {r["doc_id"]: (r["text"], r["removed_lines"]) for r in drop_shared_lines(
        spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    want = {i: (t if i == 0 or i > 5 else t.replace(f"{line}\n", "").removesuffix("\nhi"), 2 * int(0 < i < 6)) for i, t, _ in rows}
    assert found == want


def test_documents_without_ids_lose_shared_lines_too(spark):
    rows = [(None, f"own text {i}\nshared line", f"s{i}") for i in range(6)] + [(1, "x\nshared line", "s1")]
    found = drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert sum("shared line" in r["text"] for r in found) == 1 and sum(r["removed_lines"] for r in found) == 6


def test_short_lines_of_many_sites_stay_once(spark):
    rows = [(i, f"text {i}\nAll rights reserved.\n\nend {i}", f"s{i}") for i in range(5)]
    found = drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).orderBy("doc_id").collect()
    assert [r["text"] for r in found] == [rows[0][1], *[f"text {i}\n\nend {i}" for i in range(1, 5)]]


def test_statistics_and_outliers(documents):
    rows = text_statistics(documents.select("doc_id", "lang", "source", "text")).collect()
    for r in rows[::25] + rows[-8:]:
        words = re.findall("[^\x20\x09-\x0d]+", r["text"] or "")
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        again = {i + k for i, w in enumerate(windows) for k in range(8) if len(windows) < 500 and windows.count(w) > 1}
        assert (r["n_words"], r["word_chars"]) == (len(words), sum(map(len, words)))
        assert len(windows) >= 500 or r["n_repeat_words"] == len(again)
    spark = documents.sparkSession
    odd = spark.createDataFrame([(1000, "en", "s1", "%%%% ".join(WORDS)), (1001, "en", "s1", "aa bb cc dd ee ff gg hh ii " * 9)], "doc_id long, lang string, source string, text string")
    judged = reject_outliers(text_statistics(documents.select("doc_id", "lang", "source", "text").where("doc_id < 300").union(odd)))
    assert {r["doc_id"] for r in judged.where("outlier").collect()} == {1000, 1001}


def test_url_verdicts(spark):
    rules = {"net/": "block", "a.net/en/": "allow"}
    urls = ["http://X.a.net/en/1?q", "https://a.net/de/1", "http://b.net", "http://ba.net/en/", "no url", None, "ftp://a.org/x#/y"]
    found = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string"), rules).orderBy("page_id")
    assert [tuple(r) for r in found.select("host", "path", "rule", "verdict").collect()] == [
        ("x.a.net", "/en/1", "a.net/en/", "allow"), ("a.net", "/de/1", "net/", "block"), ("b.net", "", None, "allow"),
        ("ba.net", "/en/", "net/", "block"), ("", "", None, "allow"), ("", "", None, "allow"), ("a.org", "/x", None, "allow")]


def test_url_branches_take_the_verdict_of_similar_siblings(spark):
    urls = [f"http://a.org/{shop}/{i}{end}" for shop, n in (("cheap", 60), ("pills", 8), ("huge", 600)) for i in range(n) for end in (".html", "/buy")]
    urls += [f"http://a.org/news/{i}/{i}/story" for i in range(8)] + ["http://a.org/about"] * 3 + ["http://b.org/pills/1/buy", "http://a.org", None]
    found = judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), {"a.org/cheap/": "block"})
    verdicts = {(r["host"], r["path"].split("/")[1] if r["path"] else ""): r["verdict"] for r in found.collect()}
    assert verdicts == {("a.org", "cheap"): "block", ("a.org", "pills"): "block",  # built alike
                        ("a.org", "huge"): "allow",  # alike, but too large for so few examples
                        ("a.org", "news"): "allow", ("a.org", "about"): "allow", ("a.org", ""): "allow", ("b.org", "pills"): "allow", ("", ""): "allow"}


def test_url_shapes_of_a_busy_host_stay_rows(spark):
    slugs = ["".join(random.Random(i).choices("abcdefgh", k=12)) for i in range(300)]
    urls = [f"http://a.org/{'spam' if i % 2 else 'blog'}/{slug}" for i, slug in enumerate(slugs)]
    found = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string"), {"a.org/spam/a": "block", "a.org/blog/a": "allow"})
    assert {(r["template"], r["verdict"]) for r in found.where("rule is null").collect()} == {("/spam/*", "block"), ("/blog/*", "allow")}
    assert "collect_set" not in found._jdf.queryExecution().toString()


def test_chat_round_trip_within_the_budget(spark):
    # Made-up turns, some of which hold the template's own control strings.
    turns = [(c, t, ("system", "user", "assistant")[0 if t == 0 else 1 + t % 2], f"<|turn|>{t} <\\|end|> " + "word " * (t * c)) for c in range(4) for t in range(9)]
    windows = chat_windows(spark.createDataFrame([*turns, (9, None, None, None)], "conv_id int, turn int, role string, text string"), TOKENIZER, budget=200, history=60)
    found = {r["conv_id"]: r for r in conversation_digests(windows).collect()}
    for c in range(4):
        said = "".join(f"{r}\n{t}\n" for k, _, r, t in turns if k == c)
        loss = "".join(t for k, _, r, t in turns if k == c and r == "assistant")
        assert (found[c]["n_turns"], found[c]["turns_sha256"]) == (9, hashlib.sha256(said.encode()).hexdigest())
        assert found[c]["loss_sha256"] == hashlib.sha256(loss.encode()).hexdigest()
    assert windows.where("conv_id = 3").count() > 1 and found[9]["n_turns"] == 1
    tokenizer = Tokenizer.from_file(TOKENIZER)
    assert all(len(tokenizer.encode(r["text"]).ids) <= 200 for r in windows.collect())


def test_chat_windows_of_rare_words_fit_the_budget(spark):
    rng = random.Random(3)  # made-up turns of words that take several tokens each
    turns = [(c, t, ("system", "user", "assistant")[0 if t == 0 else 1 + (t + 1) % 2], prose(rng, rng.randrange(5, 60))) for c in range(9) for t in range(12)]
    windows = chat_windows(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string"), TOKENIZER, budget=400, history=100).collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    assert max(len(tokenizer.encode(r["text"]).ids) for r in windows) <= 400
    assert sum(r["new_from"] > 0 for r in windows) >= len(windows) - 9


def test_token_counts_equal_the_tokenizer(spark):
    rng, tokenizer = random.Random(1), Tokenizer.from_file(TOKENIZER)
    texts = ["".join(rng.choice([" ", "  ", "\n", "a", "aaa", "The", " ración", "é", "'s", "12", "<|", "漢字", "\r\n", " running", prose(rng, 2)]) for _ in range(20)) for _ in range(300)]
    found = count_tokens(spark.createDataFrame(list(enumerate(texts)), "id int, text string"), TOKENIZER, "id").collect()
    assert {r["id"]: r["tokens"] for r in found} == {i: len(tokenizer.encode(t).ids) for i, t in enumerate(texts)}


def test_main_text_leaves_the_frame_of_a_page_out(spark):
    page = """<html><head><title>t</title></head><body><nav><a>menu</a></nav><div class="cookie-notice">We use cookies</div><main><h1>Head &amp; tail</h1>
        <p>First   long paragraph of the article<br>with a break.<p>No.</p><form>name</form></main><div id="comments"><p>nice post, a long reader comment</p></div>
        <script>var x = "</p>";</script><footer>imprint</footer></body></html>"""
    assert main_text(page) == "Head & tail\n\nFirst long paragraph of the article with a break.\n\nNo."
    rows = extract_text(spark.createDataFrame([(1, None, "a"), (2, "", "b"), (3, "plain", "c")], "page_id int, html string, text string"))
    assert [r["text"] for r in rows.orderBy("page_id").collect()] == ["", "", "plain"]


TEXT = "A paragraph of the article that is long enough to be told from menus and notices around it."


@pytest.mark.parametrize("page, expected", [
    (f"<body><div>Buy our shoes today, they are cheap.</div><article><p>{TEXT}</p></article></body>", TEXT),  # an advert without a name
    (f"<body><article><p>{TEXT}</p><section class='comments-area'><p>{TEXT}</p></section></article></body>", TEXT),
    (f"<body><article><p>{TEXT}</p><div id='commentList'><p>{TEXT}</p></div></article></body>", TEXT),
    (f"<body><div><h1>Title</h1></div><div><p>{TEXT}</p></div></body>", f"Title\n\n{TEXT}"),
    (f"<body><h1>Site</h1><article><header><h1>Title</h1><span>by A. Writer</span></header><p>{TEXT}</p></article></body>", f"Title\n\n{TEXT}"),
    (f"<body><div>{'<a href=x>A headline elsewhere</a> ' * 9}</div><div><p>{TEXT}</p></div></body>", TEXT),  # links are no text of the page
    (f"<body><div class='widget'><p>{TEXT}</p></div></body>", TEXT),
    (f"<body><article><p>{TEXT}</p><p>Short.</p><p>{TEXT}</p></article></body>", f"{TEXT}\n\nShort.\n\n{TEXT}"),
])
def test_main_text_chooses_regions(page, expected):
    assert main_text(page) == expected


def test_main_text_takes_linear_time_for_unclosed_tags():
    def seconds(tags: int) -> float:
        start = time.perf_counter()
        assert main_text("<div>x" * tags).count("x") == tags
        return time.perf_counter() - start
    assert seconds(80_000) < 40 * max(seconds(8_000), 0.01)  # ten times as many; a hundred if each looked at all others


@pytest.mark.parametrize("page", [
    "<body><div class='content has-sidebar'><p>{}</p></div></body>",
    "<body><article class='post category-social'><p>{}</p></article></body>",
    "<body><div class='widget'><article class='related'><p>{}</p></article></div><div class='comments'><article>nice post</article></div></body>",
    "<body><div class='widget'><p>{}</p></div></body>",
    "<html><head><title>t</title><body><p>{}</p></body></html>",
    "<html><head><title>t</title><p>{}</p></html>",
])
def test_main_text_survives_common_markup(page):
    text = "A paragraph of the article that is long enough to be its main text."
    assert main_text(page.format(text)) == text


def test_empty_tables(documents):
    none = documents.where("doc_id < 0").select("doc_id", "text", "lang", "source")
    assert near_duplicates(none).count() == pack_documents(none, TOKENIZER).count() == drop_shared_lines(none).count() == 0
    assert score_quality(none, fit_quality(none)).count() == reject_outliers(text_statistics(none)).count() == 0
    assert score_toxicity(none, fit_toxicity(none, none.select("doc_id"), 0.1)).count() == 0
