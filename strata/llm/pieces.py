"""Pieces of text that a byte-level BPE tokenizer encodes independently.

The tokenizer cuts a text into pieces by a fixed pattern and merges bytes
inside each piece only, so a piece always has the same tokens wherever it
stands. Jobs therefore work out each distinct piece once per process and add
up or join the results per document.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from tokenizers import pre_tokenizers

# Up to this letter, all versions of Unicode agree on what is a letter or a digit; texts that go beyond
# are cut by the tokenizer library itself, which is slower.
PLAIN = 0x530
FAR = re.compile(f"[{chr(PLAIN)}-\U0010FFFF]")
OWN = pre_tokenizers.ByteLevel(add_prefix_space=False)


def _class(kind: str) -> str:
    return "".join(re.escape(chr(c)) for c in range(PLAIN) if unicodedata.category(chr(c))[0] == kind)


# How byte-level BPE vocabularies of this family cut text: contractions, letters, digits, other signs, white space.
L, N, S = _class("L"), _class("N"), r"\t-\r\x20\x85\xa0"
PATTERN = re.compile(
    f" ?[{L}]+| ?[{N}]+|'s|'t|'re|'ve|'m|'ll|'d| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+")
# No piece crosses a single space between two other characters.
SEAM = re.compile(r"(?<=\S) (?=\S)")
SECTION = 1 << 20
# Distinct pieces that a worker process remembers before it starts anew.
REMEMBERED = 1_000_000
_known: dict[tuple, dict] = {}


def remembered(*purpose) -> dict:
    """Results by piece that this worker process has found; the tasks it runs one after another share them."""
    known = _known.setdefault(purpose, {})
    if len(known) > REMEMBERED:
        known.clear()
    return known


class Cutter:
    """Cuts texts into pieces and special strings, as the tokenizer file says."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            self.spec = json.load(file)
        self.special = {t["content"]: t["id"] for t in self.spec["added_tokens"]}
        marks = "|".join(map(re.escape, sorted(self.special, key=len, reverse=True)))
        self.marks = re.compile(f"({marks})") if marks else None

    def __call__(self, text: str) -> Iterator[list[str]]:
        """Lists of pieces in order, of about a million characters each; a special string is a piece."""
        for k, part in enumerate(self.marks.split(text) if self.marks else [text]):
            if k % 2:
                yield [part]
                continue
            at = 0
            while at < len(part):
                seam = SEAM.search(part, at + SECTION) if len(part) - at > SECTION else None
                end = seam.start() if seam else len(part)
                section = part[at:end]
                yield (PATTERN.findall(section) if section.isascii() or not FAR.search(section)
                       else [section[a:b] for _, (a, b) in OWN.pre_tokenize_str(section)])
                at = end

    def groups(self, texts: pa.Array, most: int = 1_000_000) -> Iterator[list[tuple[int, list[str]]]]:
        """The pieces of many texts with their row numbers, in groups of about ``most`` pieces."""
        group, size = [], 0
        for i, text in enumerate(texts.fill_null("")):
            for pieces in self(text.as_py()):
                group.append((i, pieces))
                size += len(pieces)
                if size >= most:
                    yield group
                    group, size = [], 0
        if group:
            yield group
