"""Small tables, made up for the tests, for the operators that judge, mark or mix texts."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from arledger.llm import chat_format, decontamination, fingerprints, language_id, mixing, personal_data, url_filter

DOCS = "doc_id bigint, text string, lang string, source string, n_chars string, rank int"


def docs(spark, *texts, sources=None):
    sources = sources or [None] * len(texts)
    return spark.createDataFrame([(i, t, "en", s, None, None) for i, (t, s) in enumerate(zip(texts, sources, strict=True))], DOCS)


def test_url_rules_and_model(spark):
    urls = [
        "http://A.net/x", "http://shop.example.net/en/1?q", "http://example.net/de/", "https://www.example.com/de/x#y", "https://www.example.com/d",
        "http://a.org/fr/", "http://net", "http://cheap-pills-now.example.com/en/5", "http://library.example.com/en/5", "no url", None, "x://", "http://" + "a" * 50_000,
    ]
    pages = spark.createDataFrame([(i, u, 1.0) for i, u in enumerate([*urls, urls[0]])], "page_id bigint, url string, score double")
    rows = url_filter.judge_urls(pages, url_filter.seed_labels(spark)).orderBy("page_id").collect()
    assert [(r.rule, r.verdict) for r in rows[:7]] == [
        ("net/", "block"), ("example.net/en/", "allow"), ("net/", "block"), ("example.com/de/", "block"), (None, "allow"), ("org/fr/", "allow"), (None, "allow"),
    ]
    assert [r.verdict for r in rows[7:12]] == ["block", "allow", "allow", "allow", "allow"]
    assert (rows[1].host, rows[1].path) == ("shop.example.net", "/en/1") and (rows[10].host, rows[10].path) == ("", "")
    assert rows[13][1:] == rows[0][1:]


def test_chat_round_trip(spark):
    rng = random.Random(3)
    bits = ["<|end|>", "<\\|turn|>", "[INST]", "[\\\\/INST]", "</s>", "<", "[", "\\", "|end|>", "é", "\n", " ", "<<s>", ""]
    text = lambda: rng.choice([None, "".join(rng.choices(bits, k=rng.randint(0, 6)))])
    rows = [(c, t, rng.choice(["user", "assistant", "system", None, "a<|text|>b"]), text()) for c in range(40) for t in range(rng.randint(1, 7))]
    rows += [(None, None, None, None), (1, 0, "user", "x"), (1, 0, "user", "x")]
    out = chat_format.format_conversations(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string").repartition(3))
    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: chat_format.unescape(s["text"]))
    got = {r.conv_id: r for r in out.select("conv_id", chat_format.read_turns(F.col("formatted")).alias("turns"), learned.alias("learned")).collect()}
    for conv in {r[0] for r in rows}:
        want = sorted((t is not None, t or 0, role or "", text or "") for c, t, role, text in rows if c == conv)
        assert [tuple(t) for t in got[conv].turns] == [w[2:] for w in want]
        assert got[conv].learned == [w[3] for w in want if w[2] == "assistant"]


def test_mix_meets_targets(spark):
    rng = random.Random(4)
    rows = [(i, "w " * rng.randint(0, 60), None, rng.choice(["a", "a", "a", "a", "b", "c", None]), None, None) for i in range(4000)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, DOCS))
    total = {r.source: r for r in mixed.groupBy("source").agg(F.first("target").alias("t"), F.first("source_size").alias("s"), F.sum(F.expr("copies * size")).alias("n"), F.max("copies").alias("m"), F.min("copies").alias("l")).collect()}
    size = {k: r.s for k, r in total.items()}
    target, free, left = {}, {"a": 1, "b": 2, "c": 3, None: 1}, sum(size.values())
    while True:
        over = [k for k in free if left * free[k] / sum(free.values()) > 3 * size[k]]
        if not over:
            break
        target |= {k: 3 * size[k] for k in over}
        left -= sum(3 * size[k] for k in over)
        free = {k: w for k, w in free.items() if k not in over}
    target |= {k: left * w / sum(free.values()) for k, w in free.items()}
    for k, r in total.items():
        assert r.t == pytest.approx(target[k]) and abs(r.n - r.t) < 400 and 0 <= r.l <= r.m <= 3
    again = mixing.mix_sources(spark.createDataFrame(rows, DOCS).repartition(7))
    assert sorted(map(str, again.collect())) == sorted(map(str, mixed.collect()))
    assert mixing.take_copies(spark.createDataFrame(rows, DOCS), mixed).count() == mixed.agg(F.sum("copies")).first()[0]
    assert mixing.mix_sources(spark.createDataFrame([], DOCS)).count() == 0


def test_language_held_out(spark):
    rng = random.Random(6)
    # Two invented languages with different syllables.
    syllables = {"aa": ["ka", "to", "mi", "ru", "ne"], "bb": ["stra", "öch", "ein", "gul", "pfe"]}
    text = lambda lang: " ".join("".join(rng.choices(syllables[lang], k=rng.randint(1, 3))) for _ in range(30)).capitalize()
    rows = [(i, text(lang), lang, None, None, None) for i, lang in enumerate(["aa", "bb"] * 60)]
    model = language_id.learn_languages(spark.createDataFrame(rows, DOCS))
    tests = [text("aa"), text("bb"), "12 !?", "", None, "ka", "x" * 100_000 + " 1", "qwxz vbqj xxzq wqqv jjxq zzkw " * 5, text("aa")]
    got = language_id.identify(docs(spark, *tests), model).orderBy("row").collect()
    assert [r.lang_pred for r in got[:6]] == ["aa", "bb", "und", "und", "und", "aa"] and got[8].lang_pred == "aa"
    assert [r.accepted for r in got] == [True, True, False, False, False, got[5].accepted, False, False, True]
    assert all(0 <= r.score <= 1 for r in got)
    empty = language_id.learn_languages(spark.createDataFrame([], DOCS))
    assert language_id.identify(docs(spark, "text"), empty).first().lang_pred == "und"
    assert [r.accepted for r in language_id.identify(docs(spark, "text", "12", None), empty).orderBy("row").collect()] == [True, False, False]
    # A third invented language that only has long texts.
    syllables["cc"] = ["xo", "lya", "vuq", "dhi"]
    long = [(1000 + i, " ".join(text("cc") for _ in range(150)), "cc", None, None, None) for i in range(8)]
    assert min(len(r[1]) for r in long) > language_id.TRAINING_CHARS
    model = language_id.learn_languages(spark.createDataFrame(rows + long, DOCS))
    got = language_id.identify(docs(spark, text("cc"), long[0][1], text("aa")), model).orderBy("row").collect()
    assert [(r.lang_pred, r.accepted) for r in got] == [("cc", True), ("cc", True), ("aa", True)]


def test_kneser_ney_sums_to_one():
    model = language_id.train([("aa", "abcab bca cab"), ("bb", "bbc abb"), ("aa", "cabbage")])
    grams = np.exp(model.chances[0])
    unseen = np.exp(model.passed[0][0] + model.floor)
    assert grams.sum(axis=0) + unseen == pytest.approx(1, abs=0.01)


def test_masks_find_items_with_a_fifth_changed(spark):
    items, texts = [], []
    for size in range(4, 19):
        words = [f"w{size}x{i}" for i in range(size)]
        items.append((size, " ".join(words)))
        changes = list(itertools.combinations(range(size), size // 5))
        for changed in random.Random(size).sample(changes, min(60, len(changes))):
            texts.append((size, " ".join(["x y"] + ["new" if i in changed else w.upper() for i, w in enumerate(words)] + ["z"])))
    table = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(texts)], "doc_id bigint, text string")
    rows = decontamination.find_leaks(table, spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in rows) == [(i, size) for i, (size, _) in enumerate(texts)]


def test_leaks_match_a_word_by_word_search(spark):
    # Random texts of few words, some with changed copies of the items, so that chance hits are common.
    rng = random.Random(12)
    word = lambda: rng.choice("abcdefghijklmnopqrstuvwxyz") + rng.choice("aeiou")
    items = [[word() for _ in range(rng.choice([5, 12, 40, 150]))] for _ in range(30)]
    texts = []
    for _ in range(300):
        copy = [w if rng.random() > 0.2 else word() for w in rng.choice(items)]
        texts.append([word() for _ in range(rng.randint(0, 80))] + copy * rng.randint(0, 1) + [word() for _ in range(rng.randint(0, 80))])
    want = set()
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            equal = max(sum(0 <= s + k < len(text) and text[s + k] == w for k, w in enumerate(item)) for s in range(-len(item), len(text) + 1))
            want |= {(d, i)} if equal >= 0.8 * len(item) else set()
    tables = [spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(rows)], f"{name} bigint, text string") for rows, name in ((texts, "doc_id"), (items, "item_id"))]
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(*tables).collect()} == want and len(want) > 50


def test_leaks(spark):
    item = "one two three four five six seven eight nine ten"
    texts = [item, f"so: {item.title()}!", item[: len(item) // 2], "", None, "clean text without any item " * 900 + item, item.replace("five", "five or so")]
    bench = spark.createDataFrame([(1, item), (2, "too short"), (3, None), (1, item)], "item_id bigint, text string")
    for limit in (1_000_000, 0):
        rows = decontamination.find_leaks(docs(spark, *texts), bench, broadcast_seeds=limit).orderBy("doc_id").collect()
        assert [(r.doc_id, r.item_id, r.n_equal) for r in rows] == [(i, 1, 10) for i in (0, 1, 5, 6)]
    assert decontamination.find_leaks(docs(spark, *texts), bench.limit(0)).count() == 0


def test_leaks_of_short_items_and_scripts_without_spaces(spark):
    # Made-up items: one to three words, Chinese, Thai, and one without words.
    items = ["Yes", "blue whale", "the red fox", "今天天气很好，我们去公园散步。", "วันนี้อากาศดีมาก", "?!", "北京"]
    texts = ["yes, yes and yes", "a blue, whale", "blue the whale", "the red  fox.", "the red old fox", "他说：今天天气很好我们去公园跑步！然后", "ฉันคิดว่าวันนี้อากาศดีมากเลย", "yesterday", "我在北京。", "京北", "the red", "fox"]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    rows = decontamination.find_leaks(docs(spark, *texts).coalesce(1), bench).collect()
    assert sorted((r.doc_id, r.item_id) for r in rows) == [(0, 0), (1, 1), (3, 2), (5, 3), (6, 4), (8, 6)]
    assert {r.item_id: (r.n_words, r.n_equal) for r in rows}[3] == (13, 12)


def test_pipeline_judges_leaks_by_text(spark, scratch_dir):
    item = "one two three four five six seven eight nine ten"
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    rows = [(None, f"so {item}"), (None, "clean"), (7, item), (7, "clean too"), (8, None), (None, None)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.without_benchmarks(spark, table, scratch_dir).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [rows[1], *rows[3:]]))


def patterns_by_hand(text):
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda s: 13 <= len(d := re.sub("[^0-9]", "", s)) <= 19 and personal_data._luhn(d)),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda s: 9 <= len(re.sub("[^0-9]", "", s)) <= 15),
    }
    return [(k, m.start(), m.end()) for k, (rule, good) in rules.items() for m in re.finditer(rule, text) if good(m[0])]


def test_patterns_equal_plain_regular_expressions():
    rng = random.Random(8)
    bits = ["a@b.co", "@", ".", "1.2.3.4", "256", "é", " ", "-", "+1 (555) 010-9999", "4111 1111 1111 1111", "x_y%", "12", "a.b-c", "+", "\n", "@@", "0000"]
    for _ in range(4000):
        text = "".join(rng.choices(bits, k=rng.randint(1, 9)))
        assert personal_data.pattern_spans(text) == patterns_by_hand(text), text


def test_personal_data(spark):
    model = personal_data.train_field(personal_data.seed_examples(spark))
    texts = ["é call (312) 555-0199 or a.b@c.de", None, "", "in 1999 and 2004, page 17 of 30", "9" * 100_000, "from 10.1.2.3, a.b@c.de"]
    rows = personal_data.find_personal_data(docs(spark, *texts), model).orderBy("row").collect()
    assert [(s.kind, s.start, s.stop, s.exact) for s in rows[0].spans] == [("email", 25, 33, True), ("phone", 7, 21, False)]
    assert [len(r.spans) for r in rows[1:]] == [0, 0, 0, 0, 2]
    masked = [r.text for r in personal_data.mask_personal_data(docs(spark, *texts), model).orderBy("doc_id").collect()]
    assert masked == ["é call [phone] or [email]", *texts[1:5], "from [ip], [email]"]


def test_fingerprints_of_shared_passages(spark):
    rng = random.Random(9)
    text = lambda n: " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n))
    long = text(1500)
    rows = spark.createDataFrame([(1, long, "x" + long, text(1500)), (2, None, "", "ab"), (3, "aaaa", "aaaa", "é" * 70_000)], "doc_id int, text string, b string, c string")
    out = fingerprints.fingerprint_columns(rows, ["text", "b", "c"], ["doc_id"], [("same", "text", "b"), ("other", "text", "c")]).orderBy("doc_id").collect()
    assert out[0].same > 0.9 and out[0].other < 0.1
    assert (out[1].same, out[1].other, out[1].text_fingerprint) == (1.0, 0.0, "") and out[2].same == 1.0
    alone, beside = fingerprints.fingerprints(pa.array([long])), fingerprints.fingerprints(pa.array(["zz", long, None, "aaaa"]))
    assert alone[0] == beside[1]


def test_mix_comes_near_targets_of_small_sources(spark):
    rng = random.Random(9)
    rows = [(i, "w " * int(rng.paretovariate(1.1) * 20), None, rng.choice("abcdefgh"), None, None) for i in range(600)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, DOCS))
    for r in mixed.groupBy("source").agg(F.max("target").alias("t"), F.sum(F.expr("copies * size")).alias("n"), F.max("size").alias("longest")).collect():
        assert abs(r.n - r.t) < 0.05 * r.t + 0.1 * r.longest


def test_mix_keeps_columns_with_its_own_names(spark):
    frame = spark.createDataFrame([(1, "a b", "s", 5, "x", 7)], "doc_id bigint, text string, source string, copies int, part string, mixed_id int")
    taken = mixing.take_copies(frame, mixing.mix_sources(frame))
    assert taken.columns == [*frame.columns, "copy"] and taken.first()["copies"] == 5
    named = frame.withColumnRenamed("copies", "copy")
    assert mixing.take_copies(named, mixing.mix_sources(named)).first()["copy"] == 5
