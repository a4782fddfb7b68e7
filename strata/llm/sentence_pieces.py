"""SentencePiece ids of whole texts, and texts back from ids.

No piece of the vocabulary runs from a word into the space after it, so a
text splits before each gap into stretches that encode independently. Each
distinct stretch is encoded once per process by a search for the one path of
pieces that fit together, long stretches chunk by chunk (see ``piece_paths``);
texts, however long, are joined from them. The library only decodes.
"""

from __future__ import annotations

import os
import re
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from strata.llm.piece_paths import PiecePaths
from strata.llm.pieces import remembered
from strata.llm.words import slices

# The library writes a space as this sign, and takes the sign in a text for a space.
GAP = "▁"
STRETCH = re.compile(f"[ {GAP}]*[^ {GAP}]+|[ {GAP}]+")


@cache
def _library(model: str) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model)


@cache
def _paths(model: str) -> PiecePaths:
    return PiecePaths(_library(model))


def _encode(model: str):
    def encode(batches):
        paths = _paths(model)
        for batch in batches:
            for part in slices(batch, "text", 4 << 20):
                # The model puts a space before a text.
                found = [STRETCH.findall(f" {text}") if text else [] for text in part.column("text").to_pylist()]
                known = remembered("pieces", model)
                for stretch in set().union(*found).difference(known):
                    known[stretch] = np.array(paths.encode(stretch.replace(" ", GAP)), np.int32).tobytes()
                texts = [b"".join(map(known.__getitem__, stretches)) for stretches in found]
                bounds = np.cumsum([0, *(len(t) // 4 for t in texts)]).astype(np.int32)
                values = pa.array(np.frombuffer(b"".join(texts), np.int32))
                yield pa.RecordBatch.from_arrays(
                    [*(c for n, c in zip(part.schema.names, part.columns) if n != "ids"),
                     pa.ListArray.from_arrays(pa.array(bounds), values)],
                    [*(n for n in part.schema.names if n != "ids"), "ids"])
    return encode


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """Add ``ids``, the SentencePiece ids of ``text`` under the model file, without begin or end.

    A null or empty text has an empty list. Other columns stay; one named
    ``ids`` is replaced. The file must lie under the same path on every executor.
    """
    docs = docs.drop("ids")
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(_encode(model), f"{kinds}, ids array<int>")


def _decode(model: str):
    def decode(batches):
        library = _library(model)
        for batch in batches:
            for k in range(0, len(batch), 256):
                part = batch.slice(k, 256)
                lists = part.column("ids")
                sizes = np.asarray(pc.list_value_length(lists).fill_null(0))
                ids = np.split(np.asarray(lists.flatten()), np.cumsum(sizes)[:-1])
                texts = library.decode([i.tolist() for i in ids], num_threads=1)
                yield part.append_column("decoded", pa.array(texts, pa.string()))
    return decode


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """Add ``decoded``, the text that ``ids`` stand for; empty for a null or empty list."""
    encoded = encoded.drop("decoded")
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(_decode(model), f"{kinds}, decoded string")


def round_trip(docs: DataFrame, model: str) -> DataFrame:
    """``(doc_id, ids, same_text)``: the ids of ``text``, and whether they decode to the same text.

    One worker does both steps, so the texts cross between Spark and Python
    once and each task needs the memory of one worker. A null text is empty.
    """
    encode, decode = _encode(model), _decode(model)

    def there_and_back(batches):
        for batch in decode(encode(batches)):
            same = pc.equal(batch.column("decoded"), pc.fill_null(batch.column("text"), ""))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("ids"), same], ["doc_id", "ids", "same_text"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        there_and_back, f"doc_id {kind}, ids array<int>, same_text boolean")


def piece_ids(spark: SparkSession, source_dir: str, model: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and tell whether the text came back unchanged."""
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    back = round_trip(spark.read.parquet(f"{source_dir}/documents.parquet"), path)
    return back.select("doc_id", F.size("ids").cast("long").alias("n_ids"), "ids", "same_text")
