"""Token ids of a corpus as flat binary files that a training job can map into memory.

A folder holds, per writing task, ``part-N.ids`` (unsigned little-endian
integers, two bytes each where the vocabulary allows, else four),
``part-N.offsets`` (64-bit: where each document starts, then the end) and
``part-N.docs`` (64-bit document ids). Parts follow one another in ascending
document order; ``parts`` is a table of them with the number of ids and
documents before each, from prefix sums.
"""

from __future__ import annotations

import os
import zlib
from functools import cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm.pieces import Cutter, remembered
from strata.llm.shared_files import locate, new_file, working_folder
from strata.llm.words import slices

END = 2
NO_ID = np.iinfo(np.int64).min


def id_type(vocabulary: int) -> np.dtype:
    return np.dtype("<u2" if vocabulary <= 1 << 16 else "<u4")


@cache
def _tools(tokenizer: str) -> tuple[Cutter, Tokenizer]:
    return Cutter(tokenizer), Tokenizer.from_file(tokenizer)


def _ids_of(pieces: list[str], cut: Cutter, library: Tokenizer, kind: np.dtype) -> list[bytes]:
    """The library's ids of each piece.

    Pieces go to it as one text with a special string between them, which it
    never merges with its neighbours; a call for each piece costs far more.
    """
    marks = [t for t in cut.spec["added_tokens"] if not (t["lstrip"] or t["rstrip"] or t["single_word"])]
    if marks:
        text = marks[0]["content"].join(pieces)
        ids = np.array(library.encode_batch_fast([text], add_special_tokens=False)[0].ids, kind)
        at = [-1, *np.flatnonzero(ids == marks[0]["id"]).tolist(), len(ids)]
        if len(at) == len(pieces) + 1:
            data, size = ids.tobytes(), kind.itemsize
            return [data[(a + 1) * size:b * size] for a, b in zip(at, at[1:])]
    return [np.array(e.ids, kind).tobytes() for e in library.encode_batch_fast(pieces, add_special_tokens=False)]


def _encode(tokenizer: str, end: int, kind: np.dtype):
    """Batches of texts to one array of ids per text, each piece encoded once by the library."""
    cut, library = _tools(tokenizer)

    def encode(texts: pa.Array) -> list[bytes]:
        out = [[] for _ in range(len(texts))]
        for group in cut.groups(texts):
            known = remembered("ids", tokenizer, kind)
            known.update((text, np.array([i], kind).tobytes()) for text, i in cut.special.items())
            new = list(set().union(*(pieces for _, pieces in group)).difference(known))
            for k in range(0, len(new), 1000):
                some = new[k:k + 1000]
                known.update(zip(some, _ids_of(some, cut, library, kind)))
            for i, pieces in group:
                out[i].append(b"".join(map(known.__getitem__, pieces)))
        last = np.array([end], kind).tobytes()
        return [b"".join(parts) + last for parts in out]
    return encode


def _write(folder: str, tokenizer: str, end: int, kind: np.dtype):
    def write(batches):
        # Pieces are few and short; threads inside a task would only compete with other tasks.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        part, encode = TaskContext.get().partitionId(), _encode(tokenizer, end, kind)
        name, sizes, ids = f"{folder}/part-{part:06d}", [0], []
        with new_file(f"{name}.ids") as out:
            for batch in batches:
                for some in slices(batch, "text"):
                    ids.append(np.asarray(some.column("doc_id").fill_null(NO_ID), np.int64))
                    for data in encode(some.column("text")):
                        sizes.append(len(data) // kind.itemsize)
                        out.write(data)
        for ending, values in (("offsets", np.cumsum(sizes)), ("docs", np.concatenate([[], *ids]))):
            with new_file(f"{name}.{ending}") as out:
                out.write(values.astype("<i8").tobytes())
        if ids:
            yield pa.RecordBatch.from_pylist([{"part": part, "docs": len(sizes) - 1, "ids": int(sum(sizes))}])
    return write


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end: int = END) -> DataFrame:
    """Encode every text of ``(doc_id, text)`` and write the ids in ascending ``doc_id`` order.

    ``end`` follows each document, so a null or empty text has that one id.
    Rows with equal ``doc_id`` stay together in any order; those without one
    come first. Other columns are ignored. Returns the table of parts.
    """
    spark, kind = docs.sparkSession, id_type(Tokenizer.from_file(tokenizer).get_vocab_size())
    parts = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
             .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
             .mapInArrow(_write(folder, tokenizer, end, kind), "part long, docs long, ids long")
             .collect())
    rows, before_docs, before_ids = [], 0, 0
    for r in sorted(parts):
        rows.append((f"{folder}/part-{r.part:06d}", kind.str, before_docs, before_ids))
        before_docs, before_ids = before_docs + r.docs, before_ids + r.ids
    table = spark.createDataFrame(rows, "file string, kind string, docs_before long, ids_before long")
    table.write.parquet(f"{folder}/parts")
    return spark.read.parquet(f"{folder}/parts")


def open_file(uri: str, kind: str) -> np.ndarray:
    """A flat file as an array: mapped where it lies on a mounted disk, else read."""
    system, path = locate(uri)
    if not system.get_file_info(path).size:
        return np.zeros(0, kind)
    if isinstance(system, fs.LocalFileSystem):
        return np.memmap(path, kind, "r")
    with system.open_input_file(path) as file:
        return np.frombuffer(file.read(), kind)


def _read(batches):
    for batch in batches:
        for row in batch.to_pylist():
            ids = open_file(f"{row['file']}.ids", row["kind"])
            offsets, docs = open_file(f"{row['file']}.offsets", "<i8"), open_file(f"{row['file']}.docs", "<i8")
            for k in range(0, len(docs), 1000):
                at = offsets[k:k + 1001]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(docs[k:k + 1000], pa.int64(), mask=docs[k:k + 1000] == NO_ID),
                     pa.array(at[:-1] + row["ids_before"]),
                     pa.array(np.diff(at)),
                     pa.array([zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(at, at[1:])], pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_index(parts: DataFrame) -> DataFrame:
    """Each document's place in the files and a checksum of its ids as 32-bit integers, read from the files."""
    return (parts.repartition(max(1, parts.count()), "file")
            .mapInArrow(_read, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def token_files(spark: SparkSession, source_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the documents as token files and report what the files hold for each document."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return read_token_index(write_token_files(docs, working_folder(spark, "tokens"), path))
