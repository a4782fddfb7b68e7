"""Quality of texts by weak supervision: many rough rules, weighed by how well they agree.

Each rule votes good (1) or bad (0) or abstains (null). No rule decides alone.
Expectation-maximisation estimates, from the votes over the whole corpus and
without labels, how often each rule is right about good and about bad texts,
and from that the probability that a text with given votes is good. Votes are
counted by pattern first, so the estimation runs over at most ``3 ** rules``
rows, however many texts there are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.iteration import Rounds

BLANK = r"[\x20\x09-\x0D]+"
WINDOW = 5
ROUNDS = 12
# Signs in a row or on their own: markup, separators and shouting rather than sentences.
SIGN_RUN = r"[^\s\p{L}\p{N}]{2,}|(?<!\S)[^\s\p{L}\p{N}](?!\S)"
# Frequent small words of the languages that the corpus is read in.
SMALL_WORDS = ("the", "of", "and", "to", "in", "is", "that", "for", "la", "le", "de", "et", "les", "des", "el", "en",
               "y", "que", "los", "der", "die", "und", "das", "von", "zu", "mit")


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once per row, also where it stands inside a lambda."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _covered(positions: Column) -> Column:
    """How many words the windows at these ascending positions cover together."""
    reach = F.transform(positions, lambda at, k: F.least(
        F.lit(WINDOW), F.coalesce(F.get(positions, k + 1) - at, F.lit(WINDOW))))
    return F.aggregate(reach, F.lit(0), lambda total, n: total + n)


def _repeated(words: Column) -> Column:
    """Words that lie in runs of five words found more than once."""
    hashes = F.transform(F.sequence(F.lit(1), F.size(words) - (WINDOW - 1)),
                         lambda k: F.xxhash64(F.slice(words, k, F.lit(WINDOW))))

    def positions(windows: Column) -> Column:
        def again(w: Column, k: Column) -> Column:
            return (F.coalesce(F.get(windows, k + 1)["hash"] == w["hash"], F.lit(False))
                    | F.coalesce(F.get(windows, k - 1)["hash"] == w["hash"], F.lit(False)))
        return F.sort_array(F.transform(F.filter(windows, again), lambda w: w["at"]))

    def count(found: Column) -> Column:
        placed = F.transform(found, lambda h, k: F.struct(h.alias("hash"), k.alias("at")))
        return F.when(F.size(F.array_distinct(found)) < F.size(found),
                      _with(_with(F.sort_array(placed), positions), _covered)).otherwise(0)

    return F.when(F.size(words) >= WINDOW, _with(hashes, count)).otherwise(0)


def text_features(text: Column) -> Column:
    """Counts over a whole text, as a struct; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    small = F.array(*map(F.lit, SMALL_WORDS))
    return _with(F.array_remove(F.split(text, BLANK), ""), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        _with(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated(words).cast("long").alias("n_repeat_words"),
        F.regexp_count(text, F.lit(r"\p{Lu}{2,}")).cast("long").alias("n_shouted"),
        F.regexp_count(text, F.lit(SIGN_RUN)).cast("long").alias("n_sign_runs"),
        F.char_length(F.regexp_replace(text, r"[\p{L}\p{N}\s]+", "")).cast("long").alias("n_signs"),
        F.size(F.array_intersect(words, small)).cast("long").alias("n_small_words")))


def rules() -> dict[str, Column]:
    """The votes on a row of features. Between two limits a rule abstains."""
    words = F.greatest("n_words", F.lit(1))

    def low(value: Column, good: float, bad: float) -> Column:
        return F.when(value <= good, 1).when(value >= bad, 0)

    return {
        "few_symbols": low(F.col("n_symbols") / words, 0.02, 0.1),
        "no_shouting": low(F.col("n_shouted") / words, 0.1, 0.4),
        "few_sign_runs": low(F.col("n_sign_runs") / words, 0.05, 0.2),
        "mostly_letters": low(F.col("n_signs") / F.greatest("word_chars", F.lit(1)), 0.06, 0.12),
        "new_phrases": low(F.col("n_repeat_words") / words, 0.02, 0.15),
        "small_words": F.when(F.col("n_small_words") >= 3, 1).when((F.col("n_small_words") == 0) & (words >= 30), 0),
        "usual_words": F.when((F.col("word_chars") / words).between(3, 9), 1).otherwise(0),
        "enough_words": F.when(words >= 40, 1).when(words < 15, 0),
    }


def posterior(names: list[str], good: float, right: dict[str, tuple[float, float]]) -> Column:
    """Probability of a good text from its votes, the share of good texts and how often each rule is right."""
    odds = F.log(F.lit(good / (1 - good)))
    for name in names:
        on_good, on_bad = right[name]
        odds += (F.when(F.col(name) == 1, F.log(F.lit(on_good / (1 - on_bad))))
                 .when(F.col(name) == 0, F.log(F.lit((1 - on_good) / on_bad))).otherwise(0.0))
    return 1 / (1 + F.exp(-odds))


def estimate(votes: DataFrame, names: list[str], rounds: int = ROUNDS) -> tuple[float, dict]:
    """Expectation-maximisation over vote patterns ``(names..., n)``.

    Starts from rules that are right four times in five. A bad text need not
    fail every rule, but a good vote never counts against a text, nor a bad one
    for it, so good keeps its meaning.
    """
    good, right = 0.8, {name: (0.8, 0.8) for name in names}
    for _ in range(rounds):
        weighed = votes.select("*", posterior(names, good, right).alias("p"))

        def total(share: Column, where: Column) -> Column:
            return F.coalesce(F.sum(F.when(where, share * F.col("n"))), F.lit(0.0))

        p, q = F.col("p"), 1 - F.col("p")
        sums = [total(p, F.lit(True)), total(q, F.lit(True))]
        for name in names:
            vote = F.col(name)
            sums += [total(p, vote == 1), total(p, vote.isNotNull()), total(q, vote == 0), total(q, vote.isNotNull())]
        found = weighed.agg(*(s.alias(f"s{k}") for k, s in enumerate(sums))).first()
        good = min(0.99, max(0.01, (found[0] + 8) / (found[0] + found[1] + 10)))
        for k, name in enumerate(names):
            a, b, c, d = found[2 + 4 * k:6 + 4 * k]
            on_good = min(0.999, max(0.5, (a + 8) / (b + 10)))
            right[name] = on_good, min(0.999, max(1.01 - on_good, (c + 8) / (d + 10)))
    return good, right


def _judged(rows: DataFrame) -> DataFrame:
    """Add the votes, ``base_failed``, ``quality`` and ``kept`` to rows with features; writes the rows once."""
    rounds, votes = Rounds(rows.sparkSession, "quality"), rules()
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    voted = rounds.materialise(rows.withColumns(votes | {"base_failed": failed}))
    names = list(votes)
    patterns = rounds.materialise(voted.where("not base_failed").groupBy(*names).agg(F.count(F.lit(1)).alias("n")))
    quality = posterior(names, *estimate(patterns, names))
    return (voted.withColumn("quality", quality)
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5)))


def judge_quality(docs: DataFrame) -> DataFrame:
    """Features, base checks and the verdict for every row of ``(doc_id, text)``.

    ``base_failed`` marks texts of under ten words or with over a fifth of
    their words in repeated phrases. ``kept`` is false for those, else whether
    the text is more likely good than bad (``quality``). A null text is empty
    and fails. One row per input row; other columns are ignored.
    """
    return _judged(docs.select("doc_id", text_features(F.col("text")).alias("f")).select("doc_id", "f.*"))


def good_texts(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`judge_quality` keeps, with all their columns.

    Each row carries its own verdict, so ids may be missing or repeated and no
    text is shuffled.
    """
    rows = docs.select(F.struct("*").alias("doc"), text_features(F.col("text")).alias("f"))
    return _judged(rows.select("doc", "f.*")).where("kept").select("doc.*")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents to keep, with the counts behind it."""
    return judge_quality(spark.read.parquet(f"{source_dir}/documents.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "quality")
