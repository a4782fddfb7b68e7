"""Benchmark passages inside documents, found by SimHash windows and confirmed on weighted shingles.

Documents are read through windows sized after the benchmark items.
A window's 64-bit fingerprint holds, per bit, the majority over its word
pairs. Item fingerprints lie in tables by 16-bit block: any two fingerprints
within ``RADIUS`` bits agree in one of four blocks to within a quarter of it,
so looking up the four blocks of a window finds every item in reach. Each
find is then measured on the counts of its five-word shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.words import mix, shingles_of, slices, words_of

RADIUS = 11
BLOCKS = 4
SHINGLE = 5
# Items searched in one pass over the documents; a larger benchmark takes more passes.
ITEMS_PER_PASS = 10_000
# Longer items are met at every fourth word of a document, from four starts at either end of the item: a changed
# word spoils the windows at one end only.
STEP = 4
SHORT = 15
LONGEST = 1 << 14
NEAR = np.array([sum(1 << b for b in bits) for k in range(RADIUS // BLOCKS + 1)
                 for bits in combinations(range(64 // BLOCKS), k)], np.uint16)


def window_of(words: int) -> tuple[int, int]:
    """Word pairs in the windows for an item of so many words, and the step between windows.

    Windows are powers of two that leave room for a cut or changed end of the item. Where a word in the middle may
    differ, the windows at the two ends share no word.
    """
    room = words - 1 if words < SHORT else min(words * 4 // 5 - 3, max(16, words // 2 - STEP))
    return min(1 << (room.bit_length() - 1), LONGEST), 1 if words < SHORT else STEP


def fingerprints(words: np.ndarray, step: int, wanted: set[int]) -> Iterator[tuple[int, np.ndarray]]:
    """For each wanted number of word pairs, the fingerprints of the windows at every ``step``-th word.

    Longer windows are sums of two shorter ones, so each word pair is looked at once.
    """
    pairs = mix(words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:])
    bits = np.unpackbits(pairs[:len(pairs) // step * step].view(np.uint8)).reshape(-1, step, 64)
    ones, size = bits[:, 0], step
    for k in range(1, step):
        ones = ones + bits[:, k]
    while len(ones):
        if size in wanted:
            yield size, np.packbits(ones > size // 2, axis=1).view(np.uint64).ravel()
        if size >= max(wanted):
            break
        if size == 128:
            ones = ones.astype(np.uint16)
        ones = ones[:-(size // step)] + ones[size // step:]
        size *= 2


@dataclass
class Table:
    """Fingerprints of all items with one window length, findable by any block."""

    prints: np.ndarray
    items: np.ndarray
    offsets: np.ndarray
    firsts: list
    entries: list

    @classmethod
    def of(cls, rows: list) -> Table:
        prints, items, offsets = (np.array(c, t) for c, t in zip(zip(*rows), (np.uint64, np.int64, np.int64)))
        firsts, entries = [], []
        for block in prints.view(np.uint16).reshape(-1, BLOCKS).T:
            keys = (block[:, None] ^ NEAR).ravel()
            order = np.argsort(keys, kind="stable")
            firsts.append(np.searchsorted(keys[order], np.arange((1 << 16) + 1)))
            entries.append(order // len(NEAR))
        return cls(prints, items, offsets, firsts, entries)

    def near(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs (window, entry) whose fingerprints differ in at most ``RADIUS`` bits."""
        found = []
        for k, block in enumerate(prints.view(np.uint16).reshape(-1, BLOCKS).T):
            lo, hi = self.firsts[k][block], self.firsts[k][block.astype(np.int64) + 1]
            window = np.repeat(np.arange(len(prints)), hi - lo)
            place = np.arange(len(window)) - np.repeat(np.cumsum(hi - lo) - (hi - lo), hi - lo)
            entry = self.entries[k][np.repeat(lo, hi - lo) + place]
            close = np.bitwise_count(prints[window] ^ self.prints[entry]) <= RADIUS
            found.append(np.stack((window[close], entry[close])))
        return tuple(np.unique(np.concatenate(found, axis=1), axis=1))


def similarity(one: np.ndarray, other: np.ndarray) -> float:
    """Weighted Jaccard similarity of two lists of shingles: shared counts over all counts."""
    (a, n), (b, m) = (np.unique(x, return_counts=True) for x in (one, other))
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    common = np.minimum(n[i], m[j]).sum()
    return float(common / (len(one) + len(other) - common)) if len(one) + len(other) else 0.0


def _search(items: list[tuple[int, str]], least: float, drop: bool = False):
    """Report the passages in each batch of documents or, with ``drop``, return the documents without any."""
    words = words_of(pa.array([text for _, text in items], pa.string()))
    passages = [words.of(i) for i in range(len(items))]

    def search(batches):
        rows: dict[tuple[int, int], list] = {}
        for i, passage in enumerate(passages):
            if len(passage) > 1:
                pairs, step = window_of(len(passage))
                last = len(passage) - 1 - pairs
                for at in {*range(step), *range(last, last - step, -1)}:
                    _, marks = next(fingerprints(passage[at:], step, {pairs}))
                    rows.setdefault((step, pairs), []).append((marks[0], i, at))
        tables = {key: Table.of(found) for key, found in rows.items()}
        shingles = [shingles_of(p, SHINGLE) for p in passages]
        for batch in batches:
            for part in slices(batch, "text", 2 << 20):
                best: dict[tuple[int, int], tuple] = {}
                texts = words_of(part.column("text"))
                for doc, item, start in _windows(texts, tables):
                    own = texts.of(doc)
                    start = max(0, start - int(texts.bounds[doc]))
                    length = len(passages[item])
                    score = similarity(shingles_of(own[start:start + length], SHINGLE), shingles[item])
                    if score >= least and score > best.get((doc, item), (0.0,))[0]:
                        best[doc, item] = (score, start, min(length, len(own) - start))
                if drop:
                    clean = np.ones(len(part), bool)
                    clean[[doc for doc, _ in best]] = False
                    yield part.filter(pa.array(clean))
                    continue
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array([d for d, _ in best], pa.int64())),
                     pa.array([items[i][0] for _, i in best], pa.int64()),
                     *(pa.array([v[k] for v in best.values()], t)
                       for k, t in ((1, pa.int64()), (2, pa.int64()), (0, pa.float64())))],
                    ["doc_id", "item_id", "start_word", "n_words", "similarity"])
    return search


def _windows(texts, tables: dict, most: int = 1 << 16):
    """Candidates (document, item, where the item would start) over all texts, some words at a time."""
    words, doc = texts.hashes, np.repeat(np.arange(len(texts.bounds) - 1), np.diff(texts.bounds))
    for step in {step for step, _ in tables}:
        wanted = {pairs for s, pairs in tables if s == step}
        for lo in range(0, len(words), most):
            own = doc[lo:lo + most + max(wanted) + 1]
            for pairs, marks in fingerprints(words[lo:lo + most + max(wanted) + step], step, wanted):
                table, starts = tables[step, pairs], np.arange(0, min(most, len(own) - pairs), step)
                inside = own[starts] == own[starts + pairs]
                window, entry = table.near(marks[:len(starts)][inside])
                at = starts[inside][window]
                yield from zip(own[at].tolist(), table.items[entry].tolist(),
                               (lo + at - table.offsets[entry]).tolist())


def _item_sets(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The items in sets of about ``ITEMS_PER_PASS``, one at least."""
    benchmark = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text")
    sets = max(1, -(-benchmark.count() // ITEMS_PER_PASS))
    for k in range(sets):
        items = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(sets)) == k).collect()
        yield [(r.item_id, r.text) for r in items]


def contaminated(docs: DataFrame, benchmark: DataFrame, least: float = 0.8) -> DataFrame:
    """Documents ``(doc_id, text)`` that hold a passage at least ``least`` similar to an item ``(item_id, text)``.

    Returns one row per document and item: ``(doc_id, item_id, start_word,
    n_words, similarity)``, the best match. Texts or items that are null or
    with fewer than two words match nothing; an item of fewer than five words
    counts as one shingle. Repeated items are reported each; other columns are
    ignored.
    """
    docs, found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), None
    for items in _item_sets(benchmark):
        part = docs.mapInArrow(_search(items, least),
                               "doc_id long, item_id long, start_word long, n_words long, similarity double")
        found = part if found is None else found.unionByName(part)
    return found


def without_passages(docs: DataFrame, benchmark: DataFrame, least: float = 0.8) -> DataFrame:
    """The rows of ``docs`` in which :func:`contaminated` finds nothing, with all their columns.

    Each row is judged where it lies: one pass over the documents however many
    items there are, and no shuffle.
    """
    for items in _item_sets(benchmark):
        docs = docs.mapInArrow(_search(items, least, drop=True), docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark passages found in the documents."""
    return contaminated(spark.read.parquet(f"{source_dir}/documents.parquet"),
                        spark.read.parquet(f"{source_dir}/benchmark.parquet"))
