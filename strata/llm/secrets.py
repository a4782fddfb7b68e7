"""Secrets in texts: fixed patterns, and strings in sensitive places that compression cannot explain.

The second kind is measured with zstandard. A candidate costs the bytes by
which it lengthens the compressed text before it, with the compressor primed
by the words of common identifiers. Both are cut into words first, so paths,
addresses and class names repeat what the compressor knows and cost little,
while random keys, of letters alone too, cost nearly all their characters. A
key of lower-case letters alone looks like one long word and is not reported.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from functools import cache
from itertools import accumulate, groupby

import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.words import slices

KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
# A whole run of these characters matches or fails as one, so the least length can stand in the pattern.
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
# Words before a value that make it a likely credential.
SENSITIVE = re.compile(
    r"(?i:passw|passphrase|pwd|secret|token|key|auth|bearer|credential|private|signature|cookie|session)", re.ASCII)
RUN = re.compile(r"[A-Za-z0-9+/_=-]+")
LEAST = 16
START = re.compile(r"[A-Za-z0-9+/_=-]{%d}" % LEAST)
DIGIT, LETTER = re.compile("[0-9]"), re.compile("[A-Za-z]")
# A candidate starts at most so far behind a sensitive word; it may end anywhere.
REACH = 48
# Between the lines of a wrapped value, which may be quoted, indented or have written-out line breaks.
BREAK = re.compile(r"""(?:["'\x20\t+]*+(?:\\[nr]|\\?[\r\n]))++["'\x20\t]*+""")
# Between values that belong together: a line break, or the dot in a signed token.
NEXT = re.compile(rf"\.|{BREAK.pattern}")
# After a line that holds nothing else.
CLOSED = re.compile(r"""["'<]|[\x20\t]*+(?:\\|[\r\n]|\Z)""")
AROUND = 256
# Long candidates are measured in parts of about this length, as a dull stretch must not hide a key.
MEASURED = 48
# The words that a name is made of: runs of letters as camel case cuts them, and runs of digits.
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+")
# Compressed bytes per character: nearly all random keys cost 0.9 and more, names of known words 0.3 to 0.8.
NOVELTY = 0.9
# Random letters and digits break into words of two or three characters; long words are names in any language.
LONG_WORDS = 6
# Words that names in code, settings and addresses are made of.
IDENTIFIERS = (
    "access account action address admin api application array article async attribute auth authenticate "
    "authorization bearer block bucket buffer build button cache calendar certificate change channel class client "
    "cloud color column command component config configuration connection constant container content context "
    "control controller cookie count create credential current custom customer data database date debug default "
    "delete development device dialog directory document domain download editor element email enable endpoint "
    "environment error event example exception export expression field file filter folder format frame function "
    "global group handler header history home host html http image import index info input install instance "
    "integer interface internal item json key label language link list local location log manager master member "
    "memory menu message method metric mobile model module name network node notification number option order "
    "package page panel password path payment permission platform post primary private process production project "
    "property proxy public query queue read record reference refresh register release request reset resource "
    "response result role root route screen script search secret section security select server service session "
    "set size source status storage string system table target task template test text time title token "
    "transaction type update upload user valid value version view web window write").encode()


@cache
def _packer(identifiers: bytes) -> zstandard.ZstdCompressor:
    primed = zstandard.ZstdCompressionDict(identifiers, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=9, dict_data=primed, write_content_size=False, write_checksum=False)


def _words(text: str) -> str:
    return " ".join(WORD.findall(text)).lower()


def novelty(candidate: str, before: str, identifiers: bytes = IDENTIFIERS) -> float:
    """Compressed bytes that each character of the candidate adds to the text before it, both cut into words."""
    packer, around = _packer(identifiers), _words(before).encode()
    added = len(packer.compress(around + b" " + _words(candidate).encode())) - len(packer.compress(around))
    return added / len(candidate)


def _is_novel(text: str, start: int, end: int, before: str, identifiers: bytes) -> bool:
    """Whether any part of the candidate is made of short words that the text before and identifiers don't explain."""
    parts = max(1, (end - start) // MEASURED)
    cuts = [start + (end - start) * k // parts for k in range(parts + 1)]
    return any(b - a < LONG_WORDS * len(WORD.findall(text, a, b))
               and novelty(text[a:b], before, identifiers) >= NOVELTY
               for a, b in zip(cuts, cuts[1:]))


def _wrapped(text: str, start: int, end: int) -> list[tuple[int, int]]:
    """The line given and those that continue it: of the same width, and then a shorter last one."""
    lines, width = [(start, end)], end - start
    while (gap := BREAK.match(text, lines[-1][1])) and (run := RUN.match(text, gap.end())):
        size = len(run[0])
        last = size < width and (len(lines) > 1 or run[0].endswith("="))
        if not (size == width or last) or not CLOSED.match(text, run.end()):
            break
        lines.append(run.span())
        if last:
            break
    return lines


def find(text: str | None, identifiers: bytes = IDENTIFIERS) -> list[tuple[str, int, int]]:
    """Spans ``(kind, start, end)`` in code points, by start and then in the order of ``KINDS``.

    A value wrapped over lines is one span, less what the fixed patterns found of it.
    """
    text = text or ""
    spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    taken, done = sorted(s[1:] for s in spans), 0
    starts, ends = [a for a, _ in taken], [0, *accumulate((b for _, b in taken), max)]

    def is_taken(start, end):
        return ends[bisect_left(starts, end)] > start

    for word in SENSITIVE.finditer(text):
        done = max(done, word.end())
        while first := START.search(text, done, word.end() + REACH + LEAST):
            at = first.start()
            # Parts of one value are all measured against what stands before it, not against each other.
            before = text[max(0, at - AROUND):at]
            while run := START.match(text, at) and RUN.match(text, at):
                start, done = run.span()
                known = DIGIT.search(text, start, done) and is_taken(start, done)
                if not (LETTER.search(text, start, done) and (known or _is_novel(text, start, done, before, identifiers))):
                    break
                lines = _wrapped(text, start, done)
                done = lines[-1][1]
                for covered, part in groupby(lines, lambda line: is_taken(*line)):
                    if not covered:
                        part = list(part)
                        spans.append(("novel", part[0][0], part[-1][1]))
                if not (gap := NEXT.match(text, done)):
                    break
                at = gap.end()
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def _find(identifiers: bytes):
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                found = [[dict(zip(("kind", "start", "end"), s)) for s in find(t.as_py(), identifiers)]
                         for t in part.column("text")]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found, kind)], ["doc_id", "spans"])
    return scan


def find_secrets(docs: DataFrame, identifiers: bytes = IDENTIFIERS) -> DataFrame:
    """All secret spans of every text of ``(doc_id, text)``; a null or empty text has none.

    Returns ``(doc_id, spans)`` with ``spans`` an array of ``(kind, start, end)``,
    one row per input row. Other columns are ignored.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _find(identifiers), "doc_id long, spans array<struct<kind string, start long, end long>>")


def redact(text: Column) -> Column:
    """The text with each secret replaced by ``[SECRET]``; null stays null."""
    @F.pandas_udf("string")
    def replaced(texts: pd.Series) -> pd.Series:
        def clean(text):
            if text is None:
                return None
            out, at = [], 0
            for _, start, end in find(text):
                if end > at:
                    out.append(text[at:start] + "[SECRET]" if start >= at else "")
                    at = end
            return "".join(out) + text[at:]
        return texts.map(clean)
    return replaced(text)


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets per document: counts by pattern, a digest of the pattern spans, and all spans as text."""
    found = find_secrets(spark.read.parquet(f"{source_dir}/documents.parquet"))

    def of(kind):
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long")

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    return found.select(
        "doc_id", of("assign").alias("n_assign"), of("access").alias("n_access"), of("hex").alias("n_hex"),
        F.sha2(joined(F.filter("spans", lambda s: s.kind != "novel")).cast("binary"), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"), of("novel").alias("n_novel"))
