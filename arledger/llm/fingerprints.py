"""Document fingerprints by locally consistent parsing.

A text is cut into phrases at places that depend only on the few symbols around them, phrases get
names, and the names are parsed again, level by level. Equal passages therefore hold the same
phrase names wherever they stand, apart from a few at their ends. The cuts come from
deterministic coin tossing: each symbol is relabelled by the lowest bit in which it differs from its
left neighbour until fewer than eight labels are left, and a phrase begins at each local maximum.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from arledger.llm import tokens

LEVELS = 8
KEPT_NAMES = 40
ENOUGH_PHRASES = 24
PHRASE_SYMBOLS = 3.3

_U = np.uint64


def _toss(symbols: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """One round of coin tossing; symbols that differed from their left neighbour still do."""
    differ = symbols.copy()
    differ[1:] ^= symbols[:-1]
    differ[opens] = 1
    lowest = differ & (~differ + symbols.dtype.type(1))
    bit = np.bitwise_count(lowest - symbols.dtype.type(1))
    return bit * np.uint8(2) + ((symbols & lowest) != 0)


def parse(symbols: np.ndarray, opens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases of all texts and, for each text, its first phrase.

    ``opens`` holds the first symbol of each text; texts are not empty. Symbols are bytes or names.
    """
    fresh = np.append(True, symbols[1:] != symbols[:-1])
    fresh[opens] = True
    begins = np.flatnonzero(fresh)
    length = np.diff(np.append(begins, len(symbols)))
    labels = symbols[begins]
    names = tokens.byte_codes(labels) if labels.dtype == np.uint8 else labels.copy()
    runs = np.flatnonzero(length > 1)
    names[runs] = tokens.mix(names[runs] + np.uint64(2))  # whatever the length, so runs cut short stay alike
    opens = np.searchsorted(begins, opens)
    for _ in range(4):
        labels = _toss(labels, opens)
    # A peak is higher than its left neighbour; the first symbol of the next text is no neighbour.
    peak = np.zeros(len(labels), dtype=bool)
    peak[1:] = labels[1:] > labels[:-1]
    falls = np.append(labels[:-1] >= labels[1:], True)
    falls[opens[1:] - 1] = True
    peak &= falls
    peak[opens[opens + 1 < len(peak)] + 1] = False
    peak[opens] = True
    begins = np.flatnonzero(peak)
    return tokens.mix(tokens.span_sums(names, begins, np.append(begins[1:], len(names)))), np.searchsorted(begins, opens)


def fingerprints(texts: pa.Array) -> list[str]:
    """A fingerprint per text: the least phrase names of two neighbouring levels, higher ones for longer texts.

    Null and empty texts have an empty fingerprint.
    """
    out: list[str] = []
    for _, data, offsets in tokens.pieces(texts):
        count = len(offsets) - 1
        filled = np.flatnonzero(np.diff(offsets))
        found = [""] * count
        if len(filled):
            symbols, opens, levels = data, offsets[filled], []
            # A phrase is about PHRASE_SYMBOLS symbols of the level below.
            share = np.diff(offsets)[filled] / (ENOUGH_PHRASES * PHRASE_SYMBOLS)
            top = np.clip(np.log(share) / np.log(PHRASE_SYMBOLS), 0, LEVELS - 1).astype(np.int64)
            for _ in range(top.max() + 1):
                symbols, opens = parse(symbols, opens)
                levels.append((symbols, opens, np.diff(np.append(opens, len(symbols)))))
            for level, (names, opens, size) in enumerate(levels):
                used = (top == level) | (top == level + 1)
                if not used.any():
                    continue
                row = np.repeat(np.arange(len(filled)), size)
                mine = used[row]
                row, name = row[mine], names[mine] >> _U(32)
                order = np.argsort((row.astype(np.uint64) << _U(32)) | name)
                row, name = row[order], name[order]
                first = np.append(True, (row[1:] != row[:-1]) | (name[1:] != name[:-1]))
                row, name = row[first], name[first].astype(">u4")
                bounds = np.searchsorted(row, np.arange(len(filled) + 1))
                for k in np.flatnonzero(used):
                    found[filled[k]] += f"{level}" + name[bounds[k] : min(bounds[k + 1], bounds[k] + KEPT_NAMES)].tobytes().hex() + "."
        out += found
    return out


def _names(fingerprint: str) -> dict[str, list[str]]:
    return {part[0]: [part[i : i + 8] for i in range(1, len(part), 8)] for part in fingerprint.split(".")[:-1]}


def likeness(a: str, b: str) -> float:
    """About the share of phrases that two texts have in common, from 0 to 1, judged by their fingerprints."""
    if a == b:
        return 1.0
    one, two = _names(a), _names(b)
    shared = one.keys() & two.keys()
    if not shared:
        return 0.0
    level = max(shared)
    least = sorted({*one[level], *two[level]})[:KEPT_NAMES]
    return len(set(one[level]) & set(two[level]) & set(least)) / len(least)


def fingerprint_columns(rows: DataFrame, texts: Sequence[str], keep: Sequence[str], pairs: Sequence[tuple[str, str, str]] = ()) -> DataFrame:
    """The columns ``keep``, a column ``<name>_fingerprint`` for each text column, and likenesses.

    ``pairs`` lists (column name, text column, text column) to compare. Equal texts have equal
    fingerprints; a null text counts as empty, and two empty texts are alike. Rows are kept as they
    are, repeated ones included; other columns are not read.
    """
    kept = rows.select(*keep)
    names = [f"{t}_fingerprint" for t in texts]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema] + [f"{n} string" for n in names] + [f"{p[0]} double" for p in pairs])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tokens.slices(batches):
            # A text that stands in several places is parsed once.
            columns = pa.chunked_array([batch.column(len(keep) + i).fill_null("") for i in range(len(texts))])
            encoded = columns.combine_chunks().dictionary_encode()
            known = fingerprints(encoded.dictionary)
            every = [known[i] for i in encoded.indices.to_pylist()]
            prints = {t: every[i * len(batch) : (i + 1) * len(batch)] for i, t in enumerate(texts)}
            near = [pa.array([likeness(a, b) for a, b in zip(prints[x], prints[y], strict=True)], pa.float64()) for _, x, y in pairs]
            columns = [batch.column(i) for i in range(len(keep))] + [pa.array(prints[t], pa.string()) for t in texts] + near
            yield pa.RecordBatch.from_arrays(columns, names=[*keep, *names, *[p[0] for p in pairs]])

    return rows.select(*keep, *texts).mapInArrow(run, schema)
