"""Divergence of sources against plain integers, on small texts made up for the tests."""

import re
from collections import Counter, defaultdict

from strata.llm import source_divergence as module
from strata.llm.source_divergence import source_divergence


def plain(rows, least, top):
    rows = [tuple(v or "" for v in r) for r in rows]
    counts, used, out = defaultdict(Counter), defaultdict(Counter), set()
    for lang, source, text in rows:
        words = ["".join(c.lower() if c.isascii() else c for c in w)
                 for w in re.findall("[A-Za-z\x80-\U0010ffff]+", text)]
        counts[lang, source].update(words)
        used[lang].update(set(words))
    for lang in {r[0] for r in rows}:
        kept = [w for w, n in used[lang].items() if n >= least]
        groups = {s: c for (g, s), c in counts.items() if g == lang}

        whole = sum(groups.values(), Counter())
        total = {id(c): sum(c[k] for k in kept) + len(kept) for c in (whole, *groups.values())}

        def share(c, w):
            return 1 + 10 ** 9 * (c[w] + 1) // total[id(c)]

        for source, c in groups.items():
            pairs = [(s, sum((share(c, w) - share(q, w)) ** 2 // share(q, w) for w in kept))
                     for s, q in groups.items() if s != source]
            terms = [(w, (share(c, w) - share(whole, w)) ** 2 // share(whole, w)) for w in kept
                     if c[w] and share(c, w) > share(whole, w)]
            for part, items, last in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(items, key=lambda i: (-i[1], i[0].encode()))[:last]
                out |= {(lang, source, part, *item, k + 1) for k, item in enumerate(ranked)}
    return out


def test_divergence_matches_plain_integers(spark, odd, empty, monkeypatch):
    monkeypatch.setattr(module, "BLOCK", 7)
    texts = ["The sea, the SEA and Éclair", "a b c d e f g h i j k l m n o p", "sea2sea the-end çà çà", None, "...", "b d the é"]
    rows = [("en" if k % 5 else None, f"s{k * k % 4}", texts[k * 7 % 6] and f"{texts[k * 7 % 6]} {texts[k % 3]}")
            for k in range(60)]
    rows += [("xx", "one", "rare words"), ("xx", "two", None), ("xx", None, "others"), ("yy", "alone", "so so so")]
    docs = spark.createDataFrame(rows, "lang string, source string, text string")
    got = source_divergence(docs, top=5).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == plain(rows, 3, 5)
    assert source_divergence(empty.withColumnRenamed("ids", "lang")).count() == 0
    odd = odd.selectExpr("ids AS lang", "cast(doc_id % 2 AS string) AS source", "text", "n_chars AS place")
    want = plain([tuple(r)[:3] for r in odd.collect()], 2, 200)
    assert want and {tuple(r) for r in source_divergence(odd, least=2).collect()} == want
