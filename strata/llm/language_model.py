"""A log-bilinear language model learnt from a corpus, and scores of its texts.

A text's tokens are its lower-cased words and then one end. Every word of the
vocabulary has two feature vectors, one for what follows it and one for where
it stands itself, and a bias; the product of the previous word's first vector
and a word's second, plus the bias, scores it. All words outside the vocabulary
form one class, inside which a word's share follows its count, so every word
has a probability and the probabilities after any word add up to one.

The vocabulary grows with the corpus: a word belongs to it if it occurs often
enough, and of N tokens at most ``BREADTH`` times the cube root of N words can.

Training reads every training text, in two steps of noise-contrastive estimation:

1. Anchors, the ``ANCHORS`` most common words with one class for all others,
   are fitted together to the counts of their pairs, a table of fixed size.
2. Each other word is fitted to the counts of the anchors before and after it.
   Anchors stay as they are, so tasks fit their words without waiting for others.

Words are known by 64-bit hashes. The vocabulary's counts and vectors travel to
the tasks. Rarer words, which no text is full of, meet their counts in a join.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.words import slices, words_of
from strata.operators.iteration import Rounds

END = np.uint64(1)
BREADTH = 400
LEAST = 5
ANCHORS = 1024
FEATURES = 32
NOISE = 8
STEPS = 100
# Neighbours drawn by frequency that each word is taken to have had besides its own; they steady rare words.
PRIOR = 50
# Distinct pairs that a task gathers before it passes them on, words fitted and tokens scored at a time.
HELD_PAIRS = 1 << 22
FITTED = 256
SCORED = 1 << 15


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of all texts end to end, and where each text starts."""
    words = words_of(texts)
    return (np.insert(words.hashes, words.bounds[1:], END),
            words.bounds[:-1] + np.arange(len(texts)))


@dataclass
class Model:
    """Per class: the vector for what follows it, its own vector and its bias."""

    leads: np.ndarray
    vectors: np.ndarray
    bias: np.ndarray

    def log_sums(self, classes: np.ndarray) -> np.ndarray:
        """What to take off the scores after each of ``classes`` to make them log-probabilities."""
        scores = self.leads[classes] @ self.vectors.T + self.bias
        most = scores.max(axis=1)
        return most + np.log(np.exp(scores - most[:, None]).sum(axis=1))


def climb(weights: list[np.ndarray], slopes: Callable, steps: int) -> list[np.ndarray]:
    """Follow the slopes upwards by Adam."""
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in weights]
    for step in range(1, steps + 1):
        for k, slope in enumerate(slopes(*weights)):
            first, second = moments[k]
            first += 0.1 * (slope - first)
            second += 0.001 * (slope ** 2 - second)
            weights[k] = weights[k] + 0.03 * (first / (1 - 0.9 ** step)) / (
                np.sqrt(second / (1 - 0.999 ** step)) + 1e-9)
    return weights


def shares_of(pairs: np.ndarray) -> np.ndarray:
    """Each class's share of all tokens."""
    return (pairs.sum(axis=0) + 1) / (pairs.sum() + len(pairs))


def train(pairs: np.ndarray, features: int = FEATURES, noise: int = NOISE, steps: int = STEPS) -> Model:
    """Fit all classes together to the counts of each class (column) after each class (row).

    Noise-contrastive estimation tells the counted pairs from ``noise`` times as
    many words drawn by frequency; the draws are weighed by their expected
    number instead of being made.
    """
    size, rng, share = len(pairs), np.random.default_rng(11), shares_of(pairs)
    data = pairs + PRIOR * share
    data /= data.sum()
    drawn = noise * data.sum(axis=1, keepdims=True) * share

    def slopes(vectors, form, bias):
        leads = vectors @ form
        is_data = 1 / (1 + np.exp(np.log(noise * share) - leads @ vectors.T - bias))
        pull = data * (1 - is_data) - drawn * is_data
        wanted = pull @ vectors
        return pull.T @ leads + wanted @ form.T, vectors.T @ wanted, pull.sum(axis=0)

    vectors, form, bias = climb([rng.normal(0, 0.1, (size, features)), np.eye(features), np.log(share)], slopes, steps)
    return Model(vectors @ form, vectors, bias)


def fit_words(counts: np.ndarray, share: np.ndarray, known: np.ndarray, offset: np.ndarray | float,
              noise: int = NOISE, steps: int = STEPS) -> tuple[np.ndarray, np.ndarray]:
    """A vector and a constant for each word (row) from its counts beside the anchors, whose vectors are ``known``.

    The scores they give, with ``offset``, tell how much likelier the two are
    side by side than by their frequencies alone.
    """
    known = np.column_stack([known, np.ones(len(known))]).astype(np.float32)
    data = counts + PRIOR * share
    data = (data / data.sum(axis=1, keepdims=True)).astype(np.float32)
    drawn = (noise * share).astype(np.float32)
    start = np.asarray(offset - np.log(noise), np.float32)

    def slopes(found):
        is_data = 1 / (1 + np.exp(-(found @ known.T + start)))
        return [(data - (data + drawn) * is_data) @ known]

    found, = climb([np.zeros((len(counts), known.shape[1]), np.float32)], slopes, steps)
    return found[:, :-1], found[:, -1]


@dataclass
class Vocabulary:
    """Classes of the common tokens by sorted hash, and counts by class; class 0 holds all other words."""

    hashes: np.ndarray
    classes: np.ndarray
    counts: np.ndarray

    def classes_of(self, tokens: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.hashes, tokens), len(self.hashes) - 1)
        return np.where(self.hashes[at] == tokens, self.classes[at], 0)

    def read(self, texts: pa.Array):
        """Class before each token and its own, the tokens, and where each text starts."""
        tokens, starts = tokens_of(texts)
        own = self.classes_of(tokens)
        end = self.classes_of(np.array([END]))
        before = np.append(end, own[:-1])
        before[starts] = end
        return before, own, tokens, starts


def _count(batches):
    for batch in batches:
        for part in slices(batch, "text"):
            found, n = np.unique(tokens_of(part.column("text"))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["word", "n"])


def _neighbours(vocabulary: Vocabulary):
    """Count the anchors before (side 0) and after (side 1) each class; a key is class, side and anchor."""
    def count(batches):
        keys, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                before, own = vocabulary.read(part.column("text"))[:2]
                found, n = np.unique(np.concatenate([
                    2 * ANCHORS * own + np.where(before < ANCHORS, before, 0),
                    2 * ANCHORS * before + ANCHORS + np.where(own < ANCHORS, own, 0)]), return_counts=True)
                keys, at = np.unique(np.concatenate([keys, found]), return_inverse=True)
                counts = np.bincount(at, np.concatenate([counts, n]), len(keys)).astype(np.int64)
                if len(keys) > HELD_PAIRS:
                    yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], ["key", "n"])
                    keys, counts = keys[:0], counts[:0]
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], ["key", "n"])
    return count


def _fit(anchors: Model, share: np.ndarray):
    def fit(table: pa.Table) -> pa.Table:
        word, place = np.divmod(np.asarray(table.column("key")), 2 * ANCHORS)
        words, row = np.unique(word, return_inverse=True)
        counts = np.zeros((len(words), 2 * ANCHORS))
        counts[row, place] = np.asarray(table.column("n"))
        vectors, more = fit_words(counts[:, :ANCHORS], share, anchors.leads, 0.0)
        leads, _ = fit_words(counts[:, ANCHORS:], share, anchors.vectors, anchors.bias - np.log(share))
        return pa.table({"word": words, "weights": list(np.column_stack([leads, vectors, more]).astype(np.float32))})
    return fit


def _log_sums(model: Model):
    def add(batches):
        for batch in batches:
            classes = np.asarray(batch.column("id"))
            for k in range(0, len(classes), 64):
                part = classes[k:k + 64]
                yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(model.log_sums(part).astype(float))],
                                                 ["id", "log_sum"])
    return add


def _score(vocabulary: Vocabulary, model: Model, log_sums: np.ndarray):
    logs = np.log10(vocabulary.counts + 1.0)

    def model_scores(before, own):
        out = np.empty(len(own))
        for k in range(0, len(own), SCORED):
            a, b = before[k:k + SCORED], own[k:k + SCORED]
            out[k:k + SCORED] = (np.einsum("ij,ij->i", model.leads[a], model.vectors[b]) + model.bias[b]
                                 - log_sums[a])
        return out / np.log(10)

    def score(batches):
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for part in slices(batch, "text"):
                if not len(part):
                    continue
                before, own, tokens, starts = vocabulary.read(part.column("text"))
                ends, other = np.append(starts[1:], len(tokens)), own == 0
                rare, firsts = tokens[other].view(np.int64), np.cumsum(np.append(0, other))
                bounds = np.append(firsts[starts], len(rare)).astype(np.int32)

                def total(values):
                    return pa.array(np.add.reduceat(values, starts))

                yield pa.RecordBatch.from_arrays(
                    [pa.array(row + np.arange(len(part))), part.column("doc_id"), part.column("training"),
                     pa.array(ends - starts), total((vocabulary.counts[own] > 0).astype(np.int64)),
                     total(logs[own]), total(model_scores(before, own)),
                     pa.ListArray.from_arrays(pa.array(bounds), pa.array(rare))],
                    ["row", "doc_id", "training", "n_tokens", "n_common", "shares", "model", "rare"])
                row += len(part)
    return score


def learn(lessons: DataFrame, vocabulary: Vocabulary, rounds: Rounds) -> tuple[Model, np.ndarray]:
    """Fit the model to all texts of ``lessons``; also returns what makes its scores log-probabilities."""
    size = len(vocabulary.counts)
    found = rounds.materialise(lessons.mapInArrow(_neighbours(vocabulary), "key long, n long")
                               .groupBy("key").agg(F.sum("n").alias("n")))
    word, place = F.expr(f"key div {2 * ANCHORS}"), F.col("key") % (2 * ANCHORS)
    table = (found.where(place < ANCHORS)
             .groupBy(place.alias("before"), F.when(word < ANCHORS, word).otherwise(0).alias("own"))
             .agg(F.sum("n").alias("n")).toArrow())
    pairs = np.zeros((ANCHORS, ANCHORS))
    pairs[table.column("before").to_numpy(), table.column("own").to_numpy()] = table.column("n").to_numpy()
    anchors = train(pairs)
    fitted = (found.where((word == 0) | (word >= ANCHORS))
              .groupBy(F.expr(f"key div {2 * ANCHORS * FITTED}"))
              .applyInArrow(_fit(anchors, shares_of(pairs)), "word long, weights array<float>").toArrow())

    weights = np.zeros((size, 2 * FEATURES + 1), np.float32)
    core = np.column_stack([anchors.leads, anchors.vectors, anchors.bias])[:size]
    weights[1:len(core)] = core[1:]
    words = fitted.column("word").to_numpy()
    if len(words):
        weights[words] = fitted.column("weights").combine_chunks().flatten().to_numpy().reshape(len(words), -1)
    # Constants of fitted words, and of an empty class 0, count from their frequency.
    alone = np.append(0, np.arange(ANCHORS, size)).astype(np.int64)
    counts = vocabulary.counts.astype(float)
    counts[0] = pairs.sum() - counts.sum()
    weights[alone, -1] += np.log((counts[alone] + 1) / (counts.sum() + size))
    model = Model(weights[:, :FEATURES], weights[:, FEATURES:-1], weights[:, -1])
    sums = lessons.sparkSession.range(size).mapInArrow(_log_sums(model), "id long, log_sum double").toArrow()
    log_sums = np.zeros(size)
    log_sums[sums.column("id").to_numpy()] = sums.column("log_sum").to_numpy()
    return model, log_sums


def vocabulary_of(counts: DataFrame, all_tokens: int) -> Vocabulary:
    """The end and all words that occur often enough, the most common first."""
    least, end = max(LEAST, all_tokens ** (2 / 3) / BREADTH), int(END)
    table = counts.where((F.col("n") >= least) & (F.col("word") != end)).toArrow()
    words, n = table.column("word").to_numpy(), table.column("n").to_numpy()
    order = np.lexsort((words, -n))
    ends = counts.where(F.col("word") == end).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    hashes = np.append(end, words[order]).astype(np.int64).view(np.uint64)
    by_hash = np.argsort(hashes)
    return Vocabulary(hashes[by_hash], by_hash + 1, np.concatenate([[0, ends], n[order]]).astype(np.int64))


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Learn from the rows of ``(doc_id, text)`` where ``training`` holds, and score every row.

    Returns per row ``doc_id``, ``training``, ``n_tokens`` (words and the end),
    ``n_known`` (those seen in training), ``train_tokens``, ``base_score`` (log10
    probability by counts alone, each raised by one) and ``score`` (the model's).
    A null or empty text is just an end. Without training rows every token is
    unseen. Other columns are ignored.
    """
    rounds = Rounds(docs.sparkSession, "language-model")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                       F.coalesce(training, F.lit(False)).alias("training"))
    lessons = docs.where("training").select("text")
    counts = rounds.materialise(lessons.mapInArrow(_count, "word long, n long").groupBy("word").agg(
        F.sum("n").alias("n")))
    all_tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    vocabulary = vocabulary_of(counts, all_tokens)
    model, log_sums = learn(lessons, vocabulary, rounds)

    scored = rounds.materialise(docs.mapInArrow(
        _score(vocabulary, model, log_sums),
        "row long, doc_id long, training boolean, n_tokens long, n_common long, shares double, model double, "
        "rare array<long>"))
    met = (scored.select("row", F.explode("rare").alias("word")).join(counts, "word")
           .groupBy("row").agg(F.count(F.lit(1)).alias("met"), F.sum(F.log10(F.col("n") + 1)).alias("more")))
    others = all_tokens - int(vocabulary.counts.sum())
    other_words = distinct - int((vocabulary.counts > 0).sum())
    more = F.coalesce("more", F.lit(0.0))
    return scored.join(met, "row", "left").select(
        "doc_id", "training", "n_tokens", (F.col("n_common") + F.coalesce("met", F.lit(0))).alias("n_known"),
        F.lit(all_tokens).cast("long").alias("train_tokens"),
        (F.col("shares") + more - F.col("n_tokens") * float(np.log10(all_tokens + distinct + 1))).alias("base_score"),
        (F.col("model") + more - F.size("rare") * float(np.log10(others + other_words + 1))).alias("score"))


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score all documents with a model that never saw about a seventh of them."""
    share = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    scored = score_texts(docs, F.coalesce(share, F.lit(0)) != 2)
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
