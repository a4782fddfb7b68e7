"""How far apart the sources of a language are in their words.

Words are counted once per batch of texts, then summed. Every language keeps
the words that enough of its documents use, and numbers them. Each source has
its counts as arrays sorted by word number, cut into blocks of bounded width.
Every unordered pair of sources meets once per block: the shorter array is
looked up in the longer one, and words of both, of one or of neither are priced
in both directions. So no task holds a source's whole vocabulary.

A word's share of a source is ``1 + floor(SCALE * (count + 1) / (words + kept
words))``; sources differ in a word by ``floor((p - q)**2 / q)``. All numbers
are integers, so results are exact and don't depend on the order of sums.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from strata.llm.row_numbers import number_rows
from strata.llm.words import slices
from strata.operators.iteration import Rounds

WORD = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCALE = 10 ** 9
# Word numbers per block: an array of one source's counts in it takes 1 MB at most.
BLOCK = 1 << 16
PAIR = ["lang", "one", "other", "block"]


def shares(counts: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """Share of words with these counts in a source of ``total`` words, kept words added once each.

    Divides in three steps of a thousand, so that totals up to 9e15 don't overflow.
    """
    whole, rest = np.divmod(counts + 1, total)
    for _ in range(3):
        step, rest = np.divmod(rest * 1000, total)
        whole = whole * 1000 + step
    return whole + 1


def difference(share: np.ndarray, base: np.ndarray) -> np.ndarray:
    return (share - base) ** 2 // base


def _count_words(batches):
    for batch in batches:
        for part in slices(batch, "text"):
            counts, documents = defaultdict(Counter), defaultdict(Counter)
            for lang, source, text in zip(*(part.column(c).to_pylist() for c in ("lang", "source", "text"))):
                # Bytes change case for A-Z only, and no byte of another letter is among those left out.
                found = Counter(WORD.findall(text.encode().lower()))
                counts[lang, source].update(found)
                documents[lang, source].update(found.keys())
            for (lang, source), found in counts.items():
                used = documents[lang, source]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(found), pa.string()), pa.array([source] * len(found), pa.string()),
                     pa.array(list(found), pa.binary()).cast(pa.string()), pa.array(list(found.values()), pa.int64()),
                     pa.array([used[word] for word in found], pa.int64())],
                    ["lang", "source", "term", "n", "documents"])


def compare(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray], totals: tuple[int, int],
            width: int) -> tuple[int, int]:
    """What two sources differ by in a block of ``width`` words, each measured against the other.

    Each source is given as sorted word numbers and their counts.
    """
    if len(one[0]) > len(other[0]):
        return compare(other, one, totals[::-1], width)[::-1]
    (ids, counts), (longer, more) = one, other
    at = np.searchsorted(longer, ids)
    both = at < len(longer)
    both[both] = longer[at[both]] == ids[both]
    alone = np.ones(len(longer), bool)
    alone[at[both]] = False
    p, q = shares(counts, totals[0]), shares(more, totals[1])
    none = [shares(np.zeros(1, np.int64), total) for total in totals]
    absent = width - len(ids) - int(alone.sum())
    # Words of both, of the first alone, of the second alone, and of neither.
    sides = [(p[both], q[at[both]], 1), (p[~both], none[1], 1), (none[0], q[alone], 1), (none[0], none[1], absent)]
    return (sum(int(difference(a, b).sum()) * times for a, b, times in sides),
            sum(int(difference(b, a).sum()) * times for a, b, times in sides))


def _compare_block(one: pa.Table, other: pa.Table) -> pa.Table:
    def counts(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return tuple(np.asarray(table.column(c).combine_chunks().flatten(), dtype=np.int64) for c in ("ids", "counts"))

    row = one.select([*PAIR, "total", "width"]).to_pylist()[0]
    found = compare(counts(one), counts(other), (row["total"], other.column("total")[0].as_py()), row["width"])
    names = (row["one"], row["other"])
    return pa.table({"lang": [row["lang"]] * 2, "source": names, "item": names[::-1],
                     "value": pa.array(found, pa.int64())})


@F.pandas_udf(LongType())
def _excess(n: pd.Series, total: pd.Series, all_n: pd.Series, all_total: pd.Series) -> pd.Series:
    """By how much a word is more frequent in a source than in its language; null if it isn't."""
    p, q = (shares(a.to_numpy(), b.to_numpy()) for a, b in ((n, total), (all_n, all_total)))
    return pd.Series(difference(p, q), dtype="Int64").where(p > q)


def source_divergence(docs: DataFrame, least: int = 3, top: int = 200) -> DataFrame:
    """Compare the sources of each language in ``(lang, source, text)``.

    Returns ``(lang, source, part, item, value, rank)``. Part ``pair`` has every
    other source of the language as an item, with the sum of differences over
    all words that ``least`` documents of the language use. Part ``term`` has
    the ``top`` words in which a source stands out most from its language.
    Ranks start at 1, greatest value first, then by item. Nulls count as empty
    text. Repeated rows count each time. A source without words is compared
    like any other; a language's only source has no pairs. Other columns are
    ignored.
    """
    rounds = Rounds(docs.sparkSession, "divergence")
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    words = rounds.materialise(
        docs.mapInArrow(_count_words, "lang string, source string, term string, n long, documents long")
        .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")))
    kept = words.groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.sum("n").alias("all_n"))
    kept = number_rows(kept.where(F.col("documents") >= least).drop("documents"), ["lang", "term"])
    block = F.expr(f"place div {BLOCK}").alias("block")
    langs = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("kept"), F.sum("all_n").alias("all_words"))
    counts = rounds.materialise(words.drop("documents").join(kept, ["lang", "term"]))

    sizes = counts.groupBy("lang", "source").agg(F.sum("n").alias("words"))
    sources = rounds.materialise(
        docs.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(langs, "lang", "left")
        .select("lang", "source", (F.coalesce("words", F.lit(0)) + F.coalesce("kept", F.lit(0))).alias("total"),
                (F.col("all_words") + F.col("kept")).alias("all_total")))
    pairs = sources.select("lang", F.col("source").alias("one"), F.col("total").alias("one_total")).join(
        sources.select("lang", F.col("source").alias("other"), F.col("total").alias("other_total")), "lang").where(
        "one < other")
    pairs = pairs.join(kept.groupBy("lang", block).agg(F.count(F.lit(1)).alias("width")), "lang", "left")
    # Two plain arrays take a third of the room that an array of structs does, and each is sent to every pair.
    arrays = rounds.materialise(counts.groupBy("lang", "source", block).agg(
        F.sort_array(F.collect_list(F.struct("place", "n"))).alias("terms")).select(
        "lang", "source", "block", F.transform("terms", lambda t: (t["place"] % BLOCK).cast("int")).alias("ids"),
        F.transform("terms", lambda t: t["n"]).alias("counts")))

    def side(name: str) -> DataFrame:
        own = arrays.withColumnRenamed("source", name)
        return (pairs.where("width is not null").join(own, ["lang", name, "block"], "left")
                .select(*(F.col(c).alias(c) for c in (*PAIR, "width")), F.col(f"{name}_total").alias("total"),
                        F.coalesce("ids", F.expr("cast(array() AS array<int>)")).alias("ids"),
                        F.coalesce("counts", F.expr("cast(array() AS array<long>)")).alias("counts")).groupBy(*PAIR))

    priced = side("one").cogroup(side("other")).applyInArrow(
        _compare_block, "lang string, source string, item string, value long")
    # Pairs of a language that keeps no word don't differ.
    same = pairs.where("width is null").select(
        "lang", F.explode(F.array(F.struct(F.col("one").alias("source"), F.col("other").alias("item")),
                                  F.struct(F.col("other").alias("source"), F.col("one").alias("item")))).alias("p"))
    by_pair = (priced.unionByName(same.select("lang", "p.*", F.lit(0).cast("long").alias("value")))
               .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    by_term = (counts.join(sources, ["lang", "source"])
               .select("lang", "source", F.col("term").alias("item"),
                       _excess("n", "total", "all_n", "all_total").alias("value")).where("value is not null"))
    result = ["lang", "source", "part", "item", "value", "rank"]
    return (by_pair.withColumns({"part": F.lit("pair"), "rank": F.row_number().over(order)}).select(result).unionByName(
        by_term.withColumns({"part": F.lit("term"), "rank": F.row_number().over(order)}).where(F.col("rank") <= top)
        .select(result)))


def source_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which sources of the documents differ most in each language, and by which words."""
    return source_divergence(spark.read.parquet(f"{source_dir}/documents.parquet"))
