"""Near-duplicate documents by HyperMinHash sketches, confirmed on full shingle sets.

A document's set is its distinct word shingles. Documents are linked when
the Jaccard similarity of their sets reaches a threshold, and grouped by
reachability over links. Steps, each a Spark job over narrow rows:

1. Sketch: per register, the smallest of one hash over all shingles, kept as
   its count of leading zeros and the ten bits after the leading one.
2. Equal sets collapse to one representative, so exact copies, however
   many, never meet each other again.
3. Band: documents that agree on all registers of a band become neighbours of
   the band's smallest id (a star, not all pairs). Connected neighbours form
   a neighbourhood; every link lies inside one, but for pairs that share no
   band (a chance below 1e-5 at the threshold, far less above it).
4. Link: within a neighbourhood, sketches rule out pairs whose estimated
   similarity, corrected for chance register collisions, is far below the
   threshold; the rest is confirmed on the full sets. Large neighbourhoods
   are dealt out in pairs of blocks of bounded size, so no task holds one whole.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.words import mix, shingles_of, slices, words_of
from strata.operators.graph import connected_components
from strata.operators.iteration import Rounds

BANDS = 25
MANTISSA = 10
# Shingles of the documents that one task compares with each other.
BLOCK_SHINGLES = 2_000_000


def band_rows(least: float, bands: int = BANDS, miss: float = 1e-5) -> int:
    """The longest bands that still catch a pair at the threshold but for a chance of ``miss``."""
    rows = 1
    while (1 - least ** (rows + 1)) ** bands <= miss:
        rows += 1
    return rows


def registers_of(shingles: np.ndarray, count: int) -> np.ndarray:
    """HyperMinHash registers: leading zeros of each smallest hash and the bits after its leading one."""
    draws = np.random.default_rng(7).integers(0, 1 << 32, (2, count), dtype=np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(count, 0xFFFFFFFF, np.uint32)
    for k in range(0, len(short), 512):
        least = np.minimum(least, (short[k:k + 512, None] * (draws[0] | 1) + draws[1]).min(axis=0))
    # A float32 holds just that: its exponent tells the leading zeros, its fraction the next bits.
    bits = np.maximum(least, 1).astype(np.float32).view(np.uint32) >> np.uint32(23 - MANTISSA)
    return (bits - (127 << MANTISSA)).astype(np.uint16)


def band_keys(registers: np.ndarray, bands: int) -> np.ndarray:
    """One key per band, from the band's number and all its registers."""
    keys = np.arange(bands, dtype=np.uint64)
    for column in registers.reshape(bands, -1).T:
        keys = mix((keys << np.uint64(16)) ^ (keys >> np.uint64(48)) ^ column.astype(np.uint64))
    return keys


def estimate(one: np.ndarray, others: np.ndarray, size: int, sizes: np.ndarray) -> np.ndarray:
    """Jaccard similarity from registers, less the agreement that unrelated sets of these sizes show by chance."""
    chance = 0.72 / (1 << MANTISSA) * size * sizes / (size + sizes) ** 2.0
    return ((others == one).mean(axis=1) - chance) / (1 - chance)


def linked(x: int, others: np.ndarray, sets: list, sizes: np.ndarray, registers: np.ndarray,
           percent: int) -> np.ndarray:
    """Those of ``others`` whose full set is at least ``percent`` % similar to that of ``x``."""
    least = percent / 100
    slack = 5 * math.sqrt(least * (1 - least) / registers.shape[1])
    near = others[estimate(registers[x], registers[others], sizes[x], sizes[others]) >= least - slack]
    if not len(near):
        return near
    flat = np.concatenate([sets[k] for k in near])
    own = sets[x]
    at = np.minimum(np.searchsorted(own, flat), len(own) - 1)
    common = np.add.reduceat(own[at] == flat, np.concatenate(([0], np.cumsum(sizes[near])[:-1])), dtype=np.int64)
    return near[100 * common >= percent * (sizes[near] + sizes[x] - common)]


def _link_block(shingle: int, percent: int, count: int):
    def link(table: pa.Table) -> pa.Table:
        ids = np.asarray(table.column("node"), dtype=np.int64)
        sets = []
        for batch in table.select(["text"]).to_batches():
            for part in slices(batch, "text"):
                words = words_of(part.column("text"))
                sets += [np.unique(shingles_of(words.of(i), shingle)) for i in range(len(part))]
        registers = np.stack([registers_of(s, count) for s in sets])
        sizes = np.array([len(s) for s in sets], np.int64)
        label = ids.copy()
        for x in range(len(ids)):
            # Documents that already share a group with x need no look; all other pairs get one.
            others = np.flatnonzero(label != label[x])
            if not len(others):
                break
            found = linked(x, others, sets, sizes, registers, percent)
            if len(found):
                joined = np.isin(label, np.append(label[found], label[x]))
                label[joined] = label[joined].min()
        return pa.table({"src": ids, "dst": label})
    return link


def _sketch(shingle: int, rows: int, bands: int):
    def sketch(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                words, out = words_of(part.column("text")), []
                for i in range(len(part)):
                    found = np.unique(shingles_of(words.of(i), shingle))
                    if not len(found):
                        out.append((0, None, None, None))
                        continue
                    keys = band_keys(registers_of(found, rows * bands), bands)
                    out.append((len(found), int(np.bitwise_xor.reduce(found).view(np.int64)),
                                int(found.sum().view(np.int64)), keys.view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *(pa.array([r[k] for r in out], t) for k, t in enumerate(
                        (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()))))],
                    ["doc_id", "n_shingles", "set_xor", "set_sum", "bands"])
    return sketch


def near_duplicate_groups(docs: DataFrame, shingle: int = 5, percent: int = 80, bands: int = BANDS) -> DataFrame:
    """Group the documents ``(doc_id, text)`` that are near copies of one another.

    Returns ``(doc_id, n_shingles, component_id, kept)``, one row per input
    row: the size of its set, the smallest ``doc_id`` reachable over links,
    and whether it is that document. A text with fewer than ``shingle`` words
    is one shingle; one without words, or a null one, has none and stands
    alone. A row without ``doc_id`` stands alone with a null group and is kept.
    Rows that share a ``doc_id`` count as one document. Other columns are
    ignored.
    """
    rounds = Rounds(docs.sparkSession, "near-duplicates")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"))
    rows = band_rows(percent / 100, bands)
    sketches = rounds.materialise(docs.mapInArrow(
        _sketch(shingle, rows, bands),
        "doc_id long, n_shingles long, set_xor long, set_sum long, bands array<long>"))
    same = ["n_shingles", "set_xor", "set_sum"]
    firsts = rounds.materialise(
        sketches.where("doc_id is not null and n_shingles > 0").groupBy(*same)
        .agg(F.min("doc_id").alias("node"), F.any_value("bands").alias("bands")))
    banded = firsts.select("node", F.explode("bands").alias("band"))
    heads = (banded.groupBy("band").agg(F.min("node").alias("head"), F.max("node").alias("last"))
             .where("head < last").select("band", "head"))
    near = (banded.join(heads, "band").where("node != head")
            .select(F.col("node").alias("src"), F.col("head").alias("dst")))
    areas = connected_components(firsts.select("node"), near)
    sized = firsts.select("node", "n_shingles").groupBy("node").agg(F.sum("n_shingles").alias("n"))
    areas = areas.join(sized, "node")
    blocks = (areas.groupBy("component").agg(F.count(F.lit(1)).alias("members"), F.sum("n").alias("n"))
              .where("members > 1")
              .select("component", F.ceil(F.col("n") / BLOCK_SHINGLES).cast("int").alias("blocks")))
    # A block meets each block once, itself included, so every pair of documents meets.
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    members = rounds.materialise(
        areas.join(blocks, "component").withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("node", "component", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b")))
    links = (docs.withColumnRenamed("doc_id", "node").join(members, "node")
             .groupBy("component", "a", "b")
             .applyInArrow(_link_block(shingle, percent, rows * bands), "src long, dst long"))
    groups = connected_components(firsts.select("node"), links)
    labelled = firsts.join(groups, "node").select(*same, F.col("component").alias("component_id"))
    alone = F.col("doc_id").isNull() | (F.col("n_shingles") == 0)
    return (sketches.drop("bands").join(labelled, same, "left")
            .select("doc_id", "n_shingles",
                    F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def near_duplicates(spark, source_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return near_duplicate_groups(docs, shingle=3, percent=85)
