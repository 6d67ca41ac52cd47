"""Finding and masking personal data: exact patterns, and a conditional random field for the rest.

The patterns find e-mail addresses, IP addresses, payment cards and international phone numbers.
The linear-chain field labels words by their shape and that of their neighbours, and adds spans that
the patterns miss, such as phone numbers without a country code. A word without a digit or ``@`` is
always outside a span, so only runs of other words need decoding; that keeps it exact and cheap.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arledger.llm import tokens

KINDS = ("email", "ip", "card", "phone")
LABELS = ("O", *[f"{mark}-{kind}" for kind in KINDS for mark in "BI"])
MOST_EXAMPLES = 5_000

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Made-up training lines. [kind:text] marks personal data; unmarked numbers show what is none.
EXAMPLES = """call [phone:(212) 555-0143] before noon
reach us at [phone:212-555-0187] or by post
mobile [phone:0171 5550123] after six
my number is [phone:555-867-5309] thanks
office [phone:(030) 5550 1234] second floor
fax [phone:416.555.0199] room two
ring [phone:(415) 555-2671] or come by
tel [phone:020 7946 0958] ask for anna
write to [email:anna@mailhost] today
mail [email:jörg.maier@firma.example] about it
send it to [email:lea@büro.example] soon
from [email:paul@intranet] with thanks
card [card:4111.1111.1111.1111] was charged
paid by [card:5500/0000/0000/0004] last week
server [ip:10.0.0.12:8080] is down
ping [ip:192.168.1.20/24] first
the years 2019-2020 were dry
in 1987 and 1990 it rained
page 12 of 340
section 4.2.1 applies
version 2.0 of the license
order 10023344 shipped
costs 1,299.00 in total
about 3.5 percent of 20000
at 10:30 on 12/05/2021
see item 17 and item 18
room 204 floor 2
key 9f8e7d6c5b4a39281706f5e4d3c2b1a0 expired
isbn 978-3-16-148410-0 is listed
score 21-19 and 21-17
code A12B34 or C56D78
on 2021-05-12 at noon
follow @reader and @writer there
id 4827391056473829 is a batch number
model x200 and y300i
1 2 3 4 5 6 7 8
route 66 to exit 12b
ratio 16:9 or 4:3
sum 100000000 units
lines 120-140 and 300-310""".splitlines()


def seed_examples(spark: SparkSession) -> DataFrame:
    """The labelled table that the field is trained on by default: one marked line per row."""
    return spark.range(1).select(F.explode(F.array(*map(F.lit, EXAMPLES))).alias("line"))


def _luhn(digits: str) -> bool:
    doubled = [int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))]
    return sum(doubled) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all pattern matches, by kind and start; linear in the text's length."""
    found, done = [], 0
    at = text.find("@")
    while at >= 0:
        before = text[done:at]
        start = done + len(before.rstrip(_LOCAL))
        match = _DOMAIN.match(text, at) if start < at else None
        done = match.end() if match else at + 1
        if match:
            found.append(("email", start, done))
        at = text.find("@", done)
    for chain in _DOTTED.finditer(text):
        parts, start = chain[0].split("."), chain.start()
        for k in range(0, len(parts) - 3, 4):
            size = len(".".join(parts[k : k + 4]))
            if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) <= 255 for p in parts[k : k + 4]):
                found.append(("ip", start, start + size))
            start += size + 1
    for match in _CARD.finditer(text):
        if 13 <= len(digits := _digits(match[0])) <= 19 and _luhn(digits):
            found.append(("card", match.start(), match.end()))
    for match in _PHONE.finditer(text):
        if 9 <= len(_digits(match[0])) <= 15:
            found.append(("phone", match.start(), match.end()))
    return found


def shape(word: str) -> str:
    """Digits as 9, letters as a, other characters as they are, letter runs shortened."""
    marks = "".join("9" if "0" <= c <= "9" else "a" if c.isalpha() else c for c in word[:40])
    return re.sub("a+", "a", marks)


@lru_cache(100_000)
def _features(word: str) -> tuple[str, ...]:
    mark, digits = shape(word.strip(".,;:!?\"'<>")), len(_digits(word[:40]))
    return (mark, re.sub("9+", "9", mark), f"digits {min(digits, 17)}", f"starts {mark[:1]}", f"at {'@' in word}", f"dots {min(word.count('.'), 4)}")


def word_features(run: list[str], i: int) -> list[str]:
    """Features of word ``i`` of a run of words that hold a digit or ``@``."""
    near = [f"{side} {re.sub('9+', '9', shape(run[j]))}" if 0 <= j < len(run) else f"{side} none" for side, j in (("before", i - 1), ("after", i + 1))]
    return [*_features(run[i]), *near]


def read_example(line: str) -> list[tuple[list[str], list[int]]]:
    """The runs of a marked line as words and label numbers."""
    runs, words, labels = [], [], []
    for marked, kind, inside, plain in re.findall(r"(\[(\w+):([^\]]*)\])|([^\s\[]+)", line):
        for k, word in enumerate(inside.split() if marked else [plain]):
            if re.search("[0-9@]", word) or marked:
                words.append(word)
                labels.append(LABELS.index(f"{'I' if k else 'B'}-{kind}") if marked else 0)
            elif words:
                runs.append((words, labels))
                words, labels = [], []
    return [*runs, (words, labels)] if words else runs


class Field:
    """Weights of a linear-chain conditional random field over the labels."""

    def __init__(self, examples: list[tuple[list[str], list[int]]], steps: int = 300, decay: float = 0.02) -> None:
        self.index: dict[str, int] = {}
        for words, _ in examples:
            for i in range(len(words)):
                for f in word_features(words, i):
                    self.index.setdefault(f, len(self.index))
        kinds = len(LABELS)
        self.weights = np.zeros((len(self.index) + 1, kinds))
        self.moves = np.zeros((kinds, kinds))
        for a in range(kinds):
            for b in range(2, kinds, 2):  # an inner label only follows its own kind
                if a not in (b, b - 1):
                    self.moves[a, b] = -1e4
        allowed = self.moves == 0
        self.first = np.where([label.startswith("I") for label in LABELS], -1e4, 0.0)
        if not examples:
            self.weights[-1, 0] = 1
            return
        rate = 0.2
        memory = [np.zeros_like(self.weights), np.zeros_like(self.moves)]
        cases = [(np.stack([self._presence(w, i) for i in range(len(w))]), np.array(y)) for w, y in examples]
        for _ in range(steps):
            slope = [-decay * self.weights, -decay * np.where(allowed, self.moves, 0)]
            for present, labels in cases:
                single, double = self._marginals(present @ self.weights)
                single[np.arange(len(labels)), labels] -= 1
                slope[0] -= present.T @ single
                slope[1] -= double
                np.add.at(slope[1], (labels[:-1], labels[1:]), 1)
            for value, step, seen in zip((self.weights, self.moves), slope, memory, strict=True):
                seen += step**2
                value += np.where(value > -1e3, rate * step / np.sqrt(seen + 1e-9), 0)

    def _presence(self, run: list[str], i: int) -> np.ndarray:
        out = np.zeros(len(self.index) + 1)
        out[[self.index[f] for f in word_features(run, i) if f in self.index]] = 1
        out[-1] = 1
        return out

    def _marginals(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Label probabilities of each word, and summed ones of neighbouring labels."""
        ahead, back = [scores[0] + self.first], [np.zeros(len(LABELS))]
        for row in scores[1:]:
            ahead.append(np.logaddexp.reduce(ahead[-1][:, None] + self.moves, axis=0) + row)
        for row in scores[:0:-1]:
            back.append(np.logaddexp.reduce(self.moves + row + back[-1], axis=1))
        back.reverse()
        total = np.logaddexp.reduce(ahead[-1])
        double = np.zeros_like(self.moves)
        for i in range(1, len(scores)):
            double += np.exp(ahead[i - 1][:, None] + self.moves + scores[i] + back[i] - total)
        return np.exp(np.array(ahead) + np.array(back) - total), double

    def scores(self, run: list[str]) -> np.ndarray:
        rows = [[self.index[f] for f in word_features(run, i) if f in self.index] for i in range(len(run))]
        return np.stack([self.weights[r].sum(axis=0) + self.weights[-1] for r in rows])

    def decode(self, runs: list[list[str]]) -> list[np.ndarray]:
        """The likeliest labels of each run, by Viterbi over all runs of one length at a time."""
        out: list[np.ndarray] = [np.zeros(0)] * len(runs)
        by_size: dict[int, list[int]] = {}
        for i, run in enumerate(runs):
            by_size.setdefault(len(run), []).append(i)
        for size, group in by_size.items():
            scores = np.stack([self.scores(runs[i]) for i in group])
            best, came = scores[:, 0] + self.first, []
            for k in range(1, size):
                paths = best[:, :, None] + self.moves
                came.append(paths.argmax(axis=1))
                best = paths.max(axis=1) + scores[:, k]
            labels = [best.argmax(axis=1)]
            for step in reversed(came):
                labels.append(step[np.arange(len(group)), labels[-1]])
            for i, row in zip(group, np.stack(labels[::-1], axis=1), strict=True):
                out[i] = row
        return out


def train_field(examples: DataFrame, most_rows: int = MOST_EXAMPLES) -> Field:
    """Train on at most ``most_rows`` marked lines (column ``line``)."""
    lines = sorted(r["line"] for r in examples.filter("line is not null").select("line").limit(most_rows).collect())
    return Field([run for line in lines for run in read_example(line)])


_PLAUSIBLE: dict[str, Callable[[str], bool]] = {
    "email": lambda s: "@" in s[1:-1],
    "ip": lambda s: len(re.findall("[0-9]+", s)) >= 4,
    "card": lambda s: 13 <= len(d := _digits(s)) <= 19 and _luhn(d),
    "phone": lambda s: 7 <= len(_digits(s)) <= 15,
}


def _labelled_spans(words: list[tuple[int, str]], labels: np.ndarray) -> Iterator[tuple[str, int, int]]:
    """Spans of a run, given its words with their places, without punctuation around them."""
    i = 0
    while i < len(words):
        j = i + 1
        if labels[i]:
            while j < len(words) and labels[j] == (labels[i] + 1 if labels[i] % 2 else labels[i]):
                j += 1
            kind = LABELS[labels[i]][2:]
            start, end = words[i][0], words[j - 1][0] + len(words[j - 1][1])
            start += len(words[i][1]) - len(words[i][1].lstrip(".,;:!?\"'<>[]{}|*#$%&"))
            end -= len(words[j - 1][1]) - len(words[j - 1][1].rstrip(".,;:!?\"'<>[]{}|*#$%&"))
            if start < end and _PLAUSIBLE[kind](" ".join(w for _, w in words[i:j])):
                yield kind, start, end
        i = j


def _runs(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, list[tuple[int, str]]]]:
    """Text number and words, with their places in characters, of each run of words with a digit or ``@``."""
    telling = ((data >= 0x30) & (data <= 0x39)) | (data == 0x40)
    if not telling.any():
        return
    begins, ends, firsts = tokens.words(data, offsets)
    marked = np.unique(np.searchsorted(begins, np.flatnonzero(telling), side="right") - 1)
    row = np.searchsorted(firsts, marked, side="right") - 1
    place = tokens.character_index(data)
    opens = np.append(True, (np.diff(marked) > 1) | (np.diff(row) > 0))
    run: list[tuple[int, str]] = []
    for k, (word, text) in enumerate(zip(marked, row, strict=True)):
        if opens[k] and run:
            yield row[k - 1], run
            run = []
        run.append((int(place[begins[word]] - place[offsets[text]]), data[begins[word] : ends[word]].tobytes().decode()))
    yield row[-1], run


SPANS = "array<struct<kind:string,start:int,stop:int,exact:boolean>>"
_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32()), ("exact", pa.bool_())])


def _find(model: Field):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in tokens.pieces(batch.column(1)):
                count = len(offsets) - 1
                runs = list(_runs(data, offsets))
                spans: dict[int, list[tuple[str, int, int, bool]]] = {}
                for i in sorted({int(i) for i, _ in runs}):
                    text = data[offsets[i] : offsets[i + 1]].tobytes().decode()
                    spans[i] = [(*s, True) for s in pattern_spans(text)]
                for (i, words), labels in zip(runs, model.decode([[w for _, w in words] for _, words in runs]), strict=True):
                    for kind, start, end in _labelled_spans(words, labels):
                        if all(end <= s or e <= start for _, s, e, _ in spans[int(i)]):
                            spans[int(i)].append((kind, start, end, False))
                ordered = [sorted(spans.get(i, ()), key=lambda s: (KINDS.index(s[0]), s[1])) for i in range(count)]
                named = [[dict(zip(("kind", "start", "stop", "exact"), s, strict=True)) for s in row] for row in ordered]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, count), pa.array(named, pa.list_(_SPAN))], names=["row", "spans"])

    return run


def find_personal_data(docs: DataFrame, model: Field, keep: Column | str = "doc_id") -> DataFrame:
    """``keep`` as row, and spans: kind, start and stop in characters, and whether a pattern found it.

    Spans come by kind (email, ip, card, phone), then start. Spans of the field never overlap those of the patterns.
    A null text has none. Every row is kept; other columns are not read.
    """
    kept = docs.select((F.col(keep) if isinstance(keep, str) else keep).alias("row"), "text")
    return kept.mapInArrow(_find(model), f"row {kept.schema['row'].dataType.simpleString()}, spans {SPANS}")


def mask(text: str, spans: list[tuple[str, int, int]]) -> str:
    """``text`` with each span replaced by its kind in brackets; overlapping spans become one."""
    out, done = [], 0
    for kind, start, stop in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            out += [text[done:start], f"[{kind}]"]
        done = max(done, stop)
    return "".join([*out, text[done:]])


def mask_personal_data(docs: DataFrame, model: Field) -> DataFrame:
    """``docs`` with all personal data in ``text`` masked; a null text stays null, other columns are as they were."""
    at, find = docs.columns.index("text"), _find(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(at)
            numbered = pa.RecordBatch.from_arrays([pa.array(range(len(texts)), pa.int64()), texts], names=["row", "text"])
            changed = {r: s for out in find(iter([numbered])) for r, s in zip(out.column(0).to_pylist(), out.column(1).to_pylist(), strict=True) if s}
            values = texts.to_pylist()
            for r, found in changed.items():
                values[r] = mask(values[r], [(s["kind"], s["start"], s["stop"]) for s in found])
            columns = list(batch.columns)
            columns[at] = pa.array(values, texts.type)
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return docs.mapInArrow(run, docs.schema)


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of the personal data in every document of the corpus."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = find_personal_data(docs, train_field(seed_examples(spark)))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    exact = F.filter("spans", lambda s: s["exact"])
    return found.select(
        F.col("row").alias("doc_id"), *[_count(exact, kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(listed(exact).cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans"),
    )


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")
