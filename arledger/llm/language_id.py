"""Language identification with one character model per language.

The models are interpolated Kneser-Ney n-gram models. The n-grams of all languages lie in sorted
arrays of hashes, one per order, each with its log-probability in every language, so one search
scores a character for all languages. The language with the lowest cross-entropy per character
wins; text that is more surprising than nearly all held-back training text is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arledger.llm import tokens

ORDER = 4
TRAINING_TEXTS = 400
TRAINING_CHARS = 20_000
EXCERPT_CHARS = 2_000
UNKNOWN = "und"

_STEP = 0x9E3779B97F4A7C15
_SPACE = 0x20
_folded: list[np.ndarray] = []


def _fold(codes: np.ndarray) -> np.ndarray:
    """Letters in lower case, everything else a space."""
    fold = lambda c: ord(c.lower()[0]) if c.isalpha() else _SPACE
    if not _folded:
        _folded.append(np.array([fold(chr(i)) for i in range(1 << 16)], dtype=np.uint32))
    out = _folded[0][np.minimum(codes, (1 << 16) - 1)]
    for code in np.unique(codes[codes >= 1 << 16]):
        out[codes == code] = fold(chr(code))
    return out


def letters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Folded characters of all texts, where each text begins, and its number of letters.

    Runs of spaces are one space, and every text begins with ORDER - 1 spaces.
    """
    codes = _fold(np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), dtype=np.uint32))
    bounds = tokens.character_index(data)[offsets]
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    keep = codes != _SPACE
    keep[1:] |= (codes[:-1] != _SPACE) & (row[1:] == row[:-1])
    codes, row = codes[keep], row[keep]
    out = np.full(len(codes) + (ORDER - 1) * (len(offsets) - 1), _SPACE, dtype=np.uint32)
    out[np.arange(len(codes)) + (ORDER - 1) * (row + 1)] = codes
    size = np.bincount(row, minlength=len(offsets) - 1)
    begins = np.append(0, np.cumsum(size + ORDER - 1))
    return out, begins, np.bincount(row[codes != _SPACE], minlength=len(offsets) - 1)


def gram_keys(codes: np.ndarray, order: int) -> np.ndarray:
    """Hash of the ``order`` characters that end at each position, from position ORDER - 1 on."""
    out = np.full(len(codes) - ORDER + 1, order, dtype=np.uint64)
    for back in range(order):
        out += codes[ORDER - 1 - back : len(codes) - back] * np.uint64(pow(_STEP, back + 1, 2**64))
    return out


class Hashes:
    """A sorted array of hashes, with the place where each range of leading bits begins."""

    def __init__(self, hashes: np.ndarray) -> None:
        self.hashes = hashes
        self.shift = np.uint64(64 - min(20, max(8, 4 + len(hashes).bit_length())))
        heads = np.arange(1 << (64 - int(self.shift)), dtype=np.uint64) << self.shift
        self.places = np.searchsorted(hashes, heads).astype(np.int32)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each key, and whether it is there."""
        at, last = self.places[keys >> self.shift], len(self.hashes) - 1
        np.minimum(at, last, out=at)
        found = self.hashes[at]
        open_ = np.flatnonzero(found < keys)
        while len(open_):
            at[open_] += 1
            open_ = open_[at[open_] <= last]
            open_ = open_[self.hashes[at[open_]] < keys[open_]]
        np.minimum(at, last, out=at)
        return at, self.hashes[at] == keys


@dataclass
class Model:
    """Per order, from 1 on: n-gram hashes with their log-probabilities, and contexts with the log of
    the weight that passes to the next shorter n-gram. ``limits``: highest accepted cross-entropy."""

    languages: list[str]
    grams: list[Hashes] = field(default_factory=list)
    chances: list[np.ndarray] = field(default_factory=list)
    contexts: list[Hashes] = field(default_factory=list)
    passed: list[np.ndarray] = field(default_factory=list)
    floor: float = 0.0
    limits: np.ndarray | None = None

    def entropies(self, codes: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """Cross-entropy per character of each text in each language."""
        at, known = self.grams[ORDER - 1].find(gram_keys(codes, ORDER))
        total = self.chances[ORDER - 1][at]
        left = np.flatnonzero(~known)
        total[left] = 0
        for order in range(ORDER, 0, -1):
            if order < ORDER:
                at, known = self.grams[order - 1].find(gram_keys(codes, order)[left])
                total[left[known]] += self.chances[order - 1][at[known]]
                left = left[~known]
            if not len(left):
                break
            context = gram_keys(codes, order - 1)[np.maximum(left - 1, 0)] if order > 1 else np.zeros(len(left), dtype=np.uint64)
            at, known = self.contexts[order - 1].find(context)
            total[left[known]] += self.passed[order - 1][at[known]]
        total[left] += self.floor
        # Row i of total is the character at i + ORDER - 1, so a text's rows end ORDER - 1 before the next begins.
        ends = begins[1:] - ORDER + 1
        cuts = np.stack([begins[:-1], ends], axis=1).ravel()[:-1]
        padded = np.vstack([total, np.zeros((ORDER, len(self.languages)), dtype=np.float32)])
        sums = np.add.reduceat(padded, cuts, axis=0, dtype=np.float64)[::2]
        size = (ends - begins[:-1])[:, None]
        return np.where(size > 0, -sums / np.maximum(size, 1), 0)


def train(texts: list[tuple[str, str]]) -> Model:
    """Fit models on (language, text); every fourth text of a language sets its rejection limit."""
    languages = sorted({lang for lang, _ in texts})
    by_language = [[t for lang, t in texts if lang == name] for name in languages]
    flat = lambda ts: [letters(d, o) for _, d, o in tokens.pieces(pa.array(ts, pa.string()), limit=1 << 40)][0]
    held = [ts[3::4] or ts for ts in by_language]
    fitted = [flat([t for i, t in enumerate(ts) if i % 4 != 3]) for ts in by_language]
    model, shorter = Model(languages), None
    parts = []
    for codes, begins, _ in fitted:
        inside = np.ones(len(codes) - ORDER + 1, dtype=bool)
        for back in range(1, ORDER):
            inside[begins[1:-1] - back] = False
        parts.append((codes, inside))
    symbols = len(np.unique(np.concatenate([codes for codes, _ in parts])))
    model.floor = -float(np.log(symbols + 1))
    seen = []
    for order in range(1, ORDER + 1):
        keys = [gram_keys(codes, order)[inside] for codes, inside in parts]
        ahead = [np.append(np.uint64(0), gram_keys(codes, order - 1)[:-1])[inside] if order > 1 else np.zeros(inside.sum(), dtype=np.uint64) for codes, inside in parts]
        back = [gram_keys(codes, order - 1)[inside] if order > 1 else np.zeros(inside.sum(), dtype=np.uint64) for codes, inside in parts]
        grams, first = np.unique(np.concatenate(keys), return_index=True)
        seen.append((keys, grams, np.concatenate(ahead)[first], np.concatenate(back)[first]))
    for order in range(1, ORDER + 1):
        keys, grams, context, suffix = seen[order - 1]
        heads, head = np.unique(context, return_inverse=True)
        chances = np.zeros((len(grams), len(languages)))
        passed = np.zeros((len(heads), len(languages)))
        for k in range(len(languages)):
            if order == ORDER:
                counts = np.bincount(np.searchsorted(grams, keys[k]), minlength=len(grams))
            else:
                longer_keys, longer, _, longer_suffix = seen[order]
                present = np.isin(longer, longer_keys[k])
                counts = np.bincount(np.searchsorted(grams, longer_suffix[present]), minlength=len(grams))
            ones, twos = np.count_nonzero(counts == 1), np.count_nonzero(counts == 2)
            discount = min(max(ones / max(ones + 2 * twos, 1), 0.1), 0.9)
            total = np.bincount(head, counts, len(heads))
            kinds = np.bincount(head, counts > 0, len(heads))
            weight = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
            lower = np.exp(model.floor) if order == 1 else shorter[np.searchsorted(seen[order - 2][1], suffix), k]
            chances[:, k] = np.maximum(counts - discount, 0) / np.maximum(total[head], 1) + weight[head] * lower
            passed[:, k] = np.log(weight)
        shorter = chances
        model.grams.append(Hashes(grams))
        model.chances.append(np.log(chances).astype(np.float32))
        model.contexts.append(Hashes(heads))
        model.passed.append(passed.astype(np.float32))
    limits = [np.quantile(model.entropies(*flat(ts)[:2])[:, k], 0.99) for k, ts in enumerate(held)]
    model.limits = np.array(limits) + 1.0
    return model


def learn_languages(labelled: DataFrame, texts: int = TRAINING_TEXTS, most_chars: int = TRAINING_CHARS) -> Model:
    """Fit on a bounded sample of ``labelled`` (doc_id, text, lang): ``texts`` texts per language of up to ``most_chars`` characters.

    A language with fewer texts of that size is also learned from excerpts out of the middle of its longer ones.
    """
    size = F.length("text")
    long, most = size > most_chars, min(EXCERPT_CHARS, most_chars)
    excerpt = F.substring("text", ((size - most) / 2).cast("int") + 1, F.lit(most))
    usable = labelled.filter(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & (size > 0)).select(
        "doc_id", "lang", F.when(long, excerpt).otherwise(F.col("text")).alias("text"), long.alias("long")
    )
    order = Window.partitionBy("lang").orderBy("long", F.xxhash64("doc_id"), "doc_id")
    chosen = usable.select("doc_id", "lang", "long").withColumn("place", F.row_number().over(order)).filter(F.col("place") <= texts)
    ids = [r["doc_id"] for r in chosen.select("doc_id").collect()]
    rows = usable.filter(F.col("doc_id").isin(ids)).select("doc_id", "lang", "text").collect() if ids else []
    return train([(r["lang"], r["text"]) for r in sorted(rows, key=lambda r: (r["doc_id"], r["text"]))]) if rows else Model([])


def _predict(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in tokens.pieces(batch.column(1)):
                count = len(offsets) - 1
                codes, begins, size = letters(data, offsets)
                entropy = model.entropies(codes, begins) if model.languages else np.zeros((count, 1))
                best = entropy.argmin(axis=1)
                least = entropy.min(axis=1)
                score = 1 / np.exp(-20 * (entropy - least[:, None])).sum(axis=1)
                some = (size > 0) & bool(model.languages)
                names = np.array([*model.languages, UNKNOWN], dtype=object)
                limit = model.limits[best] if model.languages else 0
                accepted = (size > 0) & (least <= limit + 4 / np.sqrt(np.maximum(size, 1)))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, count), pa.array(names[np.where(some, best, -1)], pa.string()),
                        pa.array(np.where(some, score, 0.0)), pa.array(accepted),
                    ],
                    names=["row", "lang_pred", "score", "accepted"],
                )

    return run


def identify(docs: DataFrame, model: Model, keep: Column | str = "doc_id") -> DataFrame:
    """``keep`` as row, with lang_pred, score (0 to 1, how clearly it beats the others) and accepted.

    lang_pred is ``und`` for a text that is null or has no letter; such rows are not accepted, nor is
    text unlike all training text. A model without languages calls every text ``und`` and accepts all
    that have letters. Only the text is read for the prediction. Every row is kept.
    """
    kept = docs.select((F.col(keep) if isinstance(keep, str) else keep).alias("row"), "text")
    kind = kept.schema["row"].dataType.simpleString()
    return kept.mapInArrow(_predict(model), f"row {kind}, lang_pred string, score double, accepted boolean")


def fold_of(doc_id: Column) -> Column:
    """One of four fixed folds of the documents, by their id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4


def language_id(spark: SparkSession, root: str) -> DataFrame:
    """Predict the language of every document, with a fourth of them held out from learning."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = learn_languages(docs.filter(fold_of(F.col("doc_id")) != 2))
    held_out = F.coalesce(fold_of(F.col("row")) == 2, F.lit(False))
    return identify(docs, model).select(F.col("row").alias("doc_id"), held_out.alias("held_out"), "lang_pred", "score", "accepted")
