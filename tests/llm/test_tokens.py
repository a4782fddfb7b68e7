"""Token counts, files and pieces equal what the tokenizer libraries give for whole texts."""

import os
import zlib

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from strata.llm.piece_paths import PiecePaths, combine
from strata.llm.sentence_pieces import decode_pieces, encode_pieces
from strata.llm.token_counts import count_tokens
from strata.llm.token_files import _ids_of, _tools, read_token_index, write_token_files


def test_counts_and_files_match_the_library(odd, empty, tokenizers, scratch_dir):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = {r.doc_id: r.text or "" for r in odd.collect()}
    ids = {d: library.encode(t, add_special_tokens=False).ids for d, t in texts.items()}
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(odd, path).collect()} == {
        d: (len(t.encode()), len(ids[d])) for d, t in texts.items()}
    found = {r.doc_id: r[1:] for r in read_token_index(write_token_files(odd, f"{scratch_dir}/a", path)).collect()}
    start = 0
    for d in sorted(texts, key=lambda d: (d is not None, d)):
        own = np.array([*ids[d], 2], "<u4")
        assert found[d] == (start, len(own), zlib.crc32(own.tobytes()))
        start += len(own)
    assert count_tokens(empty, path).count() == 0
    assert read_token_index(write_token_files(empty, f"{scratch_dir}/b", path)).count() == 0


def test_pieces_go_to_the_library_as_one_text(tokenizers):
    cut, library = _tools(f"{tokenizers}/byte_bpe_50k.json")
    sent = []

    class Counted:
        def encode_batch_fast(self, texts, **options):
            sent.extend(texts)
            return library.encode_batch_fast(texts, **options)

    pieces = [" word", "  ", "\n", "<|", "|>", " é", "'s", "<|endoftext|", *(f" {k:x}" for k in range(500))]
    want = [np.array(library.encode(p, add_special_tokens=False).ids, "<u2").tobytes() for p in pieces]
    assert _ids_of(pieces, cut, Counted(), np.dtype("<u2")) == want and len(sent) == 1


def test_pieces_match_the_library_and_come_back(odd, empty, tokenizers):
    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    for r in decode_pieces(encode_pieces(odd, path), path).collect():
        assert r.ids == library.encode(r.text or "")
        assert r.decoded == (r.text or "").replace("▁", " ")
    assert encode_pieces(empty, path).count() == 0


def test_paths_joined_from_chunks_match_the_library(tokenizers):
    library = SentencePieceProcessor(model_file=os.path.join(tokenizers, "piece_bpe_32k.model"))
    paths, rng = PiecePaths(library), np.random.default_rng(5)
    pieces = [text.strip("▁") for text in paths.order]
    long = "".join(pieces[k] for k in rng.integers(0, len(pieces), 5000))
    texts = [long, "x" * 5000, " " * 2000 + "end", "".join(rng.choice(list("ab"), 5000)), "é中🙂\x00a" * 500]
    for text in texts:
        assert paths.encode("▁" + text.replace(" ", "▁"), 100) == library.encode(text)
    words = " ".join(pieces[k] for k in rng.integers(0, len(pieces), 200_000))
    assert len(words) > 1_000_000
    assert paths.encode("▁" + words.replace(" ", "▁"), 1 << 16) == library.encode(words)


def test_products_of_chunk_matrices_can_be_grouped_anyhow(tokenizers):
    paths = PiecePaths(SentencePieceProcessor(model_file=os.path.join(tokenizers, "piece_bpe_32k.model")))
    text = "▁internationalisationofunbrokentext" * 6
    a, b, c = (paths.transfer(text, *ends) for ends in ((0, 70), (70, 140), (140, len(text))))
    assert (combine(combine(a, b), c) == combine(a, combine(b, c))).all()
    assert combine(combine(a, b), c).max() == len(paths.trace(text))
