"""The comparison of sources against plain Python, and the transducer against a sorted list."""

from __future__ import annotations

import itertools
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from arledger.llm import source_terms, term_index, tokens
from tests.conftest import sf_root

DOCS = "doc_id bigint, text string, lang string, source string, term int, place string, value string"
TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def plain(docs, top):
    """Rows of (lang, source, part, item, value, rank)."""
    count, documents = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in docs:
        found = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        count[lang, source].update(found)
        documents[lang].update(set(found))
    out = []
    for lang in documents:
        kept = sorted((t for t, n in documents[lang].items() if n >= 3), key=str.encode)
        sources = sorted(s for k, s in count if k == lang)
        whole = sum((count[lang, s] for s in sources), Counter())

        def shares(counts, kept=kept):
            total = sum(counts[t] for t in kept) + len(kept)
            return [1 + 10**9 * (counts[t] + 1) // total for t in kept]

        p, q = {s: shares(count[lang, s]) for s in sources}, shares(whole)
        far = lambda a, b: (a - b) ** 2 // b
        for s in sources:
            pairs = sorted((-sum(map(far, p[s], p[o])), o.encode()) for o in sources if o != s)
            out += [(lang, s, "pair", o.decode(), -v, i + 1) for i, (v, o) in enumerate(pairs)]
            terms = sorted((-far(a, b), t.encode()) for t, a, b in zip(kept, p[s], q, strict=True) if count[lang, s][t] and a > b)
            out += [(lang, s, "term", t.decode(), -v, i + 1) for i, (v, t) in enumerate(terms[:top])]
    return sorted(out)


@pytest.mark.parametrize("block", [3, 50_000])
def test_against_plain_python(spark, monkeypatch, block):
    monkeypatch.setattr(source_terms, "BLOCK_TERMS", block)
    rng = random.Random(block)
    pool = ["the", "The", "CAT", "d'or", "Élan", "élan", "x1y", "internationalization", "internationality", "internal", "日本", "\x00", "a_b", *("w" + c * n for c in "abc" for n in range(1, 9))]
    rows = [(rng.choice(["en", "en", "fr", None, ""]), rng.choice(["s", "t", "é", None]), " ".join(rng.choices(pool, k=rng.randint(0, 30)))) for _ in range(300)]
    rows += [("en", "s", None), ("xx", "only", "one two"), ("xx", "none", "1 2"), ("en", "t", "again " * 20_000)] + [rows[0]] * 3
    frame = spark.createDataFrame([(i, t, lang, s, 1, "p", "v") for i, (lang, s, t) in enumerate(rows)], DOCS).repartition(5)
    got = sorted(map(tuple, source_terms.source_divergence(frame, top=6).collect()))
    assert got == plain([(lang or "", s or "", t or "") for lang, s, t in rows], 6)


def test_documents(spark):
    docs = spark.read.parquet(f"{sf_root('odd')}/documents.parquet").select("lang", "source", "text").collect()
    got = sorted(map(tuple, source_terms.divergence_audit(spark, sf_root("odd")).collect()))
    assert got == plain([tuple(v or "" for v in r) for r in docs], 200)


def test_empty_table(spark):
    assert source_terms.source_divergence(spark.createDataFrame([], DOCS)).count() == 0


def test_transducer():
    rng = random.Random(2)
    packed = lambda terms: (np.frombuffer(b"".join(terms), dtype=np.uint8), np.append(0, np.cumsum([len(t) for t in terms])).astype(np.int64))
    for letters, length in itertools.product((1, 2, 5), (1, 3, 7)):
        word = lambda spare=0, letters=letters, length=length: bytes(rng.choices(range(97, 97 + letters + spare), k=rng.randint(1 - spare, length)))
        terms = sorted({word() for _ in range(200)})
        index = term_index.unpack(term_index.build(*packed(terms)).pack())
        asked = terms + [word(1) for _ in range(200)]
        place = {t: i for i, t in enumerate(terms)}
        assert term_index.places(index, *packed(asked)).tolist() == [place.get(t, -1) for t in asked]
        assert term_index.terms_at(index, np.arange(len(terms))) == terms
    full = sorted(map(bytes, itertools.product(b"abc", repeat=6)))
    assert len(term_index.build(*packed(full)).final) == 7


@pytest.mark.parametrize("step", ["documents", "routed"])
def test_memory_for_a_batch(step):
    """A batch of four megabytes takes little memory, as each executor core works on one."""
    rng = random.Random(3)
    pool = ["".join(rng.choices("abcdefgh", k=rng.randint(3, 9))) for _ in range(5_000)]
    texts = [" ".join(rng.choices(pool, k=1_000)) for _ in range(600)]
    languages = {"en": source_terms._Language(["s"], np.zeros(1, np.uint64), np.zeros(1, np.int32), np.ones(1, np.uint64))}
    run, names = (source_terms._documents, ["lang", "text"]) if step == "documents" else (source_terms._routed(languages), ["lang", "source", "text"])
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * len(texts), "source": ["s"] * len(texts), "text": texts}).select(names)
    tokens._powers.clear()
    tracemalloc.start()
    try:
        found = sum(len(b) for b in run(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found >= len(set(pool))
    assert peak < 20 * batch.nbytes
