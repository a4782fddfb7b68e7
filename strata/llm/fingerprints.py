"""Groups of texts whose SimHash fingerprints nearly agree, found with vantage-point trees.

A fingerprint has 64 bits, each the majority of that bit over the hashes of all
shingles. Two texts are linked if few bits differ. One half of two such
fingerprints differs by half as many bits at most, so the search runs once over
the upper and once over the lower halves, each with a tree of its own:

1. A node of the tree has a vantage point and a radius. Points within the
   radius and a margin go to one side, points beyond the radius to the other.
   By the triangle inequality, points as close as the margin always share a
   side, so only those just outside the radius go to both.
2. The upper part of the trees is planted on a sample and deals all
   fingerprints to shards. Each shard is a task that goes on splitting.
3. In the smallest sets every fingerprint is compared in full, but those
   already reached from another are not compared again. So a large group
   gives a few links per member, not all pairs.

Equal fingerprints are one point. The sample only balances the shards; every
pair is found whatever it holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from strata.llm.words import slices
from strata.operators.graph import connected_components
from strata.operators.iteration import Rounds

SEED = 42
# Fingerprints per shard, and how many of them are drawn to plant the trees: 2**20 (8 MB) at most.
SHARD = 1 << 14
SAMPLE_PER_SHARD = 16
SAMPLE = 1 << 20
# Sets that are no longer split.
LEAF = 256


def fingerprint(text: str | None, shingle: int) -> int:
    """Majority bits over all runs of ``shingle`` words; 0 without words."""
    # Bytes split at the six ASCII blanks, and change case for A-Z only.
    words = (text or "").encode().lower().split()
    runs = zip(*(words[k:] for k in range(min(shingle, len(words)))))
    hashes = np.fromiter((xxh64_intdigest(b" ".join(run), SEED) for run in runs), np.uint64)
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        part = hashes[k:k + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(shingle: int):
    def read(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                found = np.array([fingerprint(text, shingle) for text in part.column("text").to_pylist()], np.uint64)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found.view(np.int64))],
                                                 ["doc_id", "fingerprint"])
    return read


def split(points: np.ndarray, margin: int) -> tuple[int, int] | None:
    """Vantage point and radius that leave the least to compare, or None if no split saves anything."""
    vantage = points[len(points) // 2]
    within = np.cumsum(np.bincount(np.bitwise_count(points ^ vantage), minlength=66 + margin)).astype(float)
    work = within[margin:] ** 2 + (len(points) - within[:len(within) - margin]) ** 2
    radius = int(work.argmin())
    return (int(vantage), radius) if work[radius] < 0.9 * len(points) ** 2 else None


def sides(points: np.ndarray, node: tuple[int, int], margin: int) -> tuple[np.ndarray, np.ndarray]:
    """Which points go to the near and which to the far side; those in the margin go to both."""
    away = np.bitwise_count(points ^ points.dtype.type(node[0]))
    return np.flatnonzero(away <= node[1] + margin), np.flatnonzero(away > node[1])


def plant(sample: np.ndarray, margin: int, least: int) -> tuple | None:
    """A tree ``(node, near, far)`` over the sample; None is a shard."""
    node = split(sample, margin) if len(sample) > least else None
    return node and (node, *(plant(sample[at], margin, least) for at in sides(sample, node, margin)))


def shards(tree: tuple | None, points: np.ndarray, at: np.ndarray, margin: int, path: int = 1) -> Iterator:
    """The shards that ``points[at]`` fall into, each as its number and the positions in it."""
    if tree is None:
        yield path, at
    elif len(at):
        for k, part in enumerate(sides(points[at], tree[0], margin)):
            yield from shards(tree[k + 1], points, at[part], margin, 2 * path + k)


def halves(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (fingerprints >> np.uint64(32)).astype(np.uint32), fingerprints.astype(np.uint32)


def linked(fingerprints: np.ndarray, half: int, bits: int) -> list[tuple[int, int]]:
    """Links ``(position, position)`` that join all fingerprints within ``bits`` of each other in this half."""
    points, found, open_sets = halves(fingerprints)[half], [], [np.arange(len(fingerprints))]
    while open_sets:
        at = open_sets.pop()
        node = split(points[at], bits // 2) if len(at) > LEAF else None
        if node:
            open_sets += [at[part] for part in sides(points[at], node, bits // 2)]
            continue
        while len(at):
            reached, at = [at[0]], at[1:]
            while reached and len(at):
                one = reached.pop()
                close = np.bitwise_count(fingerprints[at] ^ fingerprints[one]) <= bits
                if close.any():
                    found += [(one, other) for other in at[close]]
                    reached += at[close].tolist()
                    at = at[~close]
    return found


def _deal(trees: list, margin: int):
    def deal(batches):
        for batch in batches:
            points = np.asarray(batch.column("fingerprint"), dtype=np.int64).view(np.uint64)
            for half, part in enumerate(halves(points)):
                for shard, at in shards(trees[half], part, np.arange(len(part)), margin):
                    rows = batch.take(pa.array(at))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(at), half, np.int32)), pa.array(np.full(len(at), shard, np.int64)),
                         rows.column("fingerprint"), rows.column("node")], ["half", "shard", "fingerprint", "node"])
    return deal


def _link_shard(bits: int):
    def link(table: pa.Table) -> pa.Table:
        points = np.asarray(table.column("fingerprint"), dtype=np.int64).view(np.uint64)
        nodes = np.asarray(table.column("node"), dtype=np.int64)
        at = np.array(linked(points, table.column("half")[0].as_py(), bits), np.int64).reshape(-1, 2)
        return pa.table({"src": nodes[at[:, 0]], "dst": nodes[at[:, 1]]})
    return link


def fingerprint_groups(docs: DataFrame, shingle: int = 5, bits: int = 3) -> DataFrame:
    """Group the documents ``(doc_id, text)`` whose fingerprints are linked, directly or through others.

    Returns ``(doc_id, fingerprint, component_id)``, one row per input row: the
    fingerprint as 16 hex digits and the smallest ``doc_id`` of the group. A
    text with fewer than ``shingle`` words is one shingle. A text without words,
    or a null one, has fingerprint zero and is linked like any other. A row
    without ``doc_id`` links nothing and has no group. Other columns are ignored.
    """
    rounds = Rounds(docs.sparkSession, "fingerprints")
    found = rounds.materialise(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                               .mapInArrow(_fingerprints(shingle), "doc_id long, fingerprint long"))
    points = rounds.materialise(found.where("doc_id is not null").groupBy("fingerprint")
                                .agg(F.min("doc_id").alias("node")))
    count = points.count()
    drawn = min(SAMPLE, -(-count * SAMPLE_PER_SHARD // SHARD))
    share = F.pmod(F.xxhash64("fingerprint"), F.lit(max(1, count))) < drawn
    sample = np.array([r[0] for r in points.where(share).select("fingerprint").collect()], np.int64).view(np.uint64)
    trees = [plant(half, bits // 2, SAMPLE_PER_SHARD) for half in halves(sample)]
    links = (points.mapInArrow(_deal(trees, bits // 2), "half int, shard long, fingerprint long, node long")
             .groupBy("half", "shard").applyInArrow(_link_shard(bits), "src long, dst long"))
    groups = points.join(connected_components(points.select("node"), links), "node")
    return (found.join(groups.select("fingerprint", F.col("component").alias("component_id")), "fingerprint", "left")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                    F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")))


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints of three-word shingles differ in at most three bits."""
    return fingerprint_groups(spark.read.parquet(f"{source_dir}/documents.parquet"), shingle=3)
