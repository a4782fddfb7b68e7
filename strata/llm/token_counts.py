"""Token counts of whole texts under a byte-level BPE vocabulary.

Pieces of a batch lie end to end in one ragged numpy array of symbols. In
each round every piece merges its lowest-ranked pair, all pieces at once,
until no piece has a pair left; the surviving symbols are the tokens.
"""

from __future__ import annotations

import os
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.pieces import Cutter, remembered
from strata.llm.words import slices

NONE = np.iinfo(np.int64).max


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class PairMerger:
    """The merges of a vocabulary file, as arrays sorted by pair."""

    def __init__(self, spec: dict):
        vocab = spec["model"]["vocab"]
        self.size = len(vocab)
        self.of_byte = np.array([vocab[c] for c in _byte_letters()], np.int64)
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        pairs = np.array([vocab[a] * self.size + vocab[b] for a, b in merges], np.int64)
        order = np.argsort(pairs)
        self.pairs, self.ranks = pairs[order], order
        self.made = np.array([vocab[a + b] for a, b in merges], np.int64)

    def rank(self, symbols: np.ndarray, rows: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Merge rank of the pairs that begin at the given spots; NONE where nothing merges."""
        after = np.minimum(at + 1, len(symbols) - 1)
        pairs = symbols[at] * self.size + symbols[after]
        found = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        same = (self.pairs[found] == pairs) & (rows[at] == rows[after]) & (after > at)
        return np.where(same, self.ranks[found], NONE)

    def lengths(self, pieces: list[bytes]) -> np.ndarray:
        """How many symbols are left of each piece when nothing more merges."""
        sizes = np.array([len(p) for p in pieces], np.int64)
        out, rows = sizes.copy(), np.repeat(np.arange(len(pieces)), sizes)
        symbols = self.of_byte[np.frombuffer(b"".join(pieces), np.uint8)]
        rank = self.rank(symbols, rows, np.arange(len(symbols)))
        while len(symbols):
            starts = np.flatnonzero(np.concatenate(([True], rows[1:] != rows[:-1])))
            least = np.repeat(np.minimum.reduceat(rank, starts), np.diff(starts, append=len(rows)))
            keep = least != NONE
            spots = np.flatnonzero((rank == least) & keep)
            if not len(spots):
                break
            # In a run of overlapping hits, such as a pair of equal letters, each second one is taken.
            heads = np.concatenate(([True], np.diff(spots) > 1))
            nth = np.arange(len(spots)) - np.flatnonzero(heads)[np.cumsum(heads) - 1]
            spots = spots[nth % 2 == 0]
            symbols[spots] = self.made[rank[spots]]
            keep[spots + 1] = False
            out -= np.bincount(rows[spots], minlength=len(out))
            spots = np.cumsum(keep)[spots] - 1
            symbols, rows, rank = symbols[keep], rows[keep], rank[keep]
            changed = np.concatenate((spots, np.maximum(spots - 1, 0)))
            rank[changed] = self.rank(symbols, rows, changed)
        return out


@cache
def _tools(path: str) -> tuple[Cutter, PairMerger]:
    cut = Cutter(path)
    return cut, PairMerger(cut.spec)


def _count(path: str):
    def count(batches):
        cut, merger = _tools(path)
        for batch in batches:
            for part in slices(batch, "text"):
                totals = [0] * len(part)
                for group in cut.groups(part.column("text")):
                    known = remembered("lengths", path)
                    new = list(set().union(*(pieces for _, pieces in group)).difference(known))
                    known.update(zip(new, merger.lengths([p.encode() for p in new]).tolist()))
                    known.update(dict.fromkeys(cut.special, 1))
                    for i, pieces in group:
                        totals[i] += sum(map(known.__getitem__, pieces))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pc.binary_length(part.column("text")).fill_null(0).cast(pa.int64()),
                     pa.array(totals, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])
    return count


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """UTF-8 bytes and tokens of every text of ``(doc_id, text)`` under the vocabulary file ``tokenizer``.

    Special strings inside a text count as one token. A null or empty text
    has none. One row per input row; other columns are ignored. The file must
    be readable under the same path on every executor.
    """
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(_count(tokenizer), "doc_id long, n_bytes long, n_tokens long"))


def token_counts(spark: SparkSession, source_dir: str, tokenizer: str | None = None, limit: int = 1024) -> DataFrame:
    """Size of every document in tokens, and whether it exceeds a context of ``limit`` tokens."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return count_tokens(docs, path).withColumn("over_limit", F.col("n_tokens") > limit)
