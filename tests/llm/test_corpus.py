"""Shards, archives, language model and quality on odd rows and small tables."""

import hashlib
import math
import re
from collections import Counter
from datetime import datetime

import numpy as np
from pyspark.sql import functions as F

from strata.llm.curve_shards import _edges, hilbert_index, write_shards
from strata.llm.language_model import score_texts, train, vocabulary_of
from strata.llm.quality import judge_quality
from strata.llm.web_archives import read_archives, records, write_archives
from tests.llm.conftest import passage


def test_curve_visits_each_cell_once_in_single_steps():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    index = hilbert_index(cells, 3)
    assert sorted(index) == list(range(512))
    assert set(np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1)) == {1}


def test_shards_are_even_and_gapless(odd, empty, scratch_dir):
    rows = write_shards(odd, f"{scratch_dir}/a", ["source", "n_chars"], 4).collect()
    assert sorted(Counter(r.shard for r in rows).values()) == [3, 3, 3, 4]
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(n))
               for s, n in Counter(r.shard for r in rows).items())
    assert Counter(r.text for r in rows) == Counter(r.text for r in odd.collect())
    assert write_shards(empty, f"{scratch_dir}/b", ["source", "n_chars"], 4).count() == 0


def test_repeated_rows_and_like_named_columns(spark, scratch_dir):
    rows = [(7, "same text", "s", 1, 2, 3)] * 20 + [(k, f"text {k}", f"long common prefix {k % 8}", 1, 2, 3) for k in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, shift int, rank int, task int")
    written = write_shards(docs, f"{scratch_dir}/a", ["source", "shift"], 24)
    got = written.collect()
    assert set(Counter(r.shard for r in got).values()) == {2, 3} and len({r.shard for r in got}) == 24
    assert Counter(tuple(r[c] for c in docs.columns) for r in got) == Counter(rows)
    # Sources lie apart although they begin alike: hardly any shard holds two of them.
    assert sum(len({r.source for r in got if r.shard == s}) for s in range(24)) <= 24 + 8


def test_cells_are_cut_by_all_values(spark):
    rows = spark.range(20_000).selectExpr("format_string('%05d', id) AS source", "id AS n_chars")
    assert list(_edges(rows, "source", 4)) == ["04999", "09999", "14999"]
    assert list(_edges(rows, "n_chars", 4)) == [4999, 9999, 14999]


def test_archives_round_trip(spark, scratch_dir):
    page = "<p>" + "same " * 40
    rows = [(5, "u5", page), (3, "u3", page), (9, None, page), (1, "u1", "short"), (2, "u\n2", "short"), (4, "u4", None),
            (None, "u", page)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("first", F.lit("clash"))
    got = {r.page_id: r for r in read_archives(write_archives(pages, f"{scratch_dir}/a")).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in got.items()} == {
        5: ("revisit", 3), 3: ("response", None), 9: ("revisit", 3), 1: ("response", None), 2: ("response", None),
        4: ("response", None), None: ("response", None)}
    assert all(got[i].payload_digest == hashlib.sha256((h or "").encode()).hexdigest() for i, _, h in rows)
    assert got[3].html == page and got[5].html is None and got[5].payload_bytes == len(page)
    assert read_archives(write_archives(pages.where("false"), f"{scratch_dir}/b")).count() == 0


def test_archive_records_have_a_date_and_an_id_of_their_own(spark, scratch_dir):
    pages = spark.createDataFrame([(None, "u", "a"), (None, "u", "b"), (7, None, "c")],
                                  "page_id long, url string, html string")
    heads = []
    for row in write_archives(pages, f"{scratch_dir}/c").collect():
        with open(row.file.removeprefix("file:"), "rb") as file:
            heads += [headers for headers, _ in records(file)]
    assert len({h["WARC-Record-ID"] for h in heads}) == 3
    assert all(datetime.strptime(h["WARC-Date"], "%Y-%m-%dT%H:%M:%SZ") for h in heads)


def test_model_is_normalised_and_learns(spark, odd):
    pairs = np.zeros((4, 4))
    pairs[[1, 2, 3], [2, 3, 1]] = 1000
    model = train(pairs)
    logs = model.leads @ model.vectors.T + model.bias - model.log_sums(np.arange(4))[:, None]
    assert np.allclose(np.exp(logs).sum(axis=1), 1) and logs[1, 2] > np.log(0.7)
    rows = [(k, " ".join(["tick tock"] * 30) + f" {passage(k, 5)}") for k in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    total = score_texts(docs, F.col("doc_id") % 5 != 2).where("not training").agg(F.sum("score"), F.sum("base_score"))
    score, base = total.first()
    assert score > base + 10
    assert score_texts(odd, F.col("doc_id") > 3).count() == odd.count()


def test_counts_and_base_scores_equal_plain_ones(spark, odd):
    def tokens(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x20\x09-\x0D]+", lower) + [None]

    texts = {r.doc_id: r.text for r in odd.where("doc_id is not null").collect()}
    for least in (3, 100):
        counts = Counter(t for d, text in texts.items() if d > least for t in tokens(text))
        total = sum(counts.values())
        rows = {r.doc_id: r for r in score_texts(odd, F.col("doc_id") > least).collect()}
        for d, text in texts.items():
            own = tokens(text)
            base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own)
            assert (rows[d].n_tokens, rows[d].n_known, rows[d].train_tokens) == (
                len(own), sum(counts[t] > 0 for t in own), total)
            assert math.isclose(rows[d].base_score, base, rel_tol=1e-9, abs_tol=1e-9) and rows[d].score <= 1e-6


def test_vocabulary_grows_with_the_corpus(spark):
    # Word k stands about 1 / k of the times that word 1 does.
    def known(scale):
        rows = spark.range(1, 20_000).select(F.col("id").alias("word"), (F.lit(scale) / F.col("id")).cast("long").alias("n"))
        return len(vocabulary_of(rows.where("n > 0"), rows.agg(F.sum("n")).first()[0]).counts)

    assert 2 * known(10_000) < known(1_000_000)


def test_quality_separates_made_up_junk(spark, odd, empty):
    clean = [(k, f"The cat of house {k} and a dog. " + ". ".join(passage(k + 40 * i, 9) for i in range(8)))
             for k in range(80)]
    junk = [(100 + k, " ".join(w + "$$$" for w in passage(k, 60).split())) for k in range(12)]
    repeated = [(200, "again and again we say " * 20), (201, "too short")]
    docs = spark.createDataFrame(clean + junk + repeated, "doc_id long, text string")
    kept = {r.doc_id for r in judge_quality(docs).where("kept").collect()}
    assert kept == {d for d, _ in clean}
    assert judge_quality(odd).count() == odd.count() and judge_quality(empty).count() == 0
