"""SentencePiece BPE as a best-path search that can start anywhere in a text.

A row of pieces is what BPE makes of a text exactly if BPE leaves every two
neighbours apart when it sees just the two. So there is one path of such pieces
through a text, and any part of it can be searched without the rest.

A stretch of text is cut into chunks. A boundary's states are the pieces that
may reach it or lie across it. Each chunk yields a max-plus matrix: the number
of pieces between a state at its start and one at its end, minus infinity where
no path leads. Products of the matrices, which may be formed in any grouping,
tell the state at every boundary; each chunk then traces its own pieces back.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import accumulate

import numpy as np
from ahocorasick import Automaton
from sentencepiece import SentencePieceProcessor

# A stretch without a gap is searched whole up to twice this many characters.
CHUNK = 1 << 14
START = -1
NO_PATH = np.int64(-1 << 40)
NEVER = float("inf")


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Max-plus product: the most pieces over both parts, for each pair of outer states."""
    return np.maximum((first[:, :, None] + second[None]).max(axis=1), NO_PATH)


class PiecePaths:
    """Paths through the pieces of one BPE model with byte fallback."""

    def __init__(self, library: SentencePieceProcessor):
        normal = [k for k in range(library.get_piece_size()) if not (
            library.is_control(k) or library.is_unknown(k) or library.is_byte(k) or library.is_unused(k))]
        self.text = {k: library.id_to_piece(k) for k in normal}
        self.size = {k: len(text) for k, text in self.text.items()}
        self.order = {text: -library.get_score(k) for k, text in self.text.items()}
        self.longest = max(self.size.values())
        self.bytes = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.automaton = Automaton()
        for k, text in self.text.items():
            self.automaton.add_word(text, k)
        self.automaton.make_automaton()
        known = "".join(re.escape(text) for text in self.order if len(text) == 1)
        self.unknown = re.compile(f"([^{known}])")
        self.merges = lru_cache(None)(self._merges)
        self.fits = lru_cache(1 << 18)(self._fits)

    def _merges(self, piece: int) -> list[tuple[float, str, str]] | None:
        """How BPE builds a piece: each merge's order, and the outer symbols after it. None if it never does."""
        symbols, steps = list(self.text[piece]), []
        while len(symbols) > 1:
            order, k = min((self.order.get(a + b, NEVER), k) for k, (a, b) in enumerate(zip(symbols, symbols[1:])))
            if order == NEVER:
                return None
            symbols[k:k + 2] = [symbols[k] + symbols[k + 1]]
            steps.append((order, symbols[0], symbols[-1]))
        return [*steps, (NEVER, "", "")]

    def _fits(self, left: int, right: int) -> bool:
        """Whether BPE leaves two neighbours apart: no merge across their border comes before their own."""
        after = self.merges(right)
        if left == START or after is None:
            return after is not None
        before = self.merges(left)
        if before is None:
            return False
        x, y, i, j = self.text[left][-1], self.text[right][0], 0, 0
        while True:
            across, own, other = self.order.get(x + y, NEVER), before[i][0], after[j][0]
            # Of equal merges the leftmost comes first.
            if across < own and across <= other:
                return False
            if own == other == NEVER:
                return True
            if own <= other:
                x, i = before[i][2], i + 1
            else:
                y, j = after[j][1], j + 1

    def trace(self, text: str, before: int = START, goal: int | None = None) -> list[int]:
        """The pieces of ``text`` that follow the piece ``before``, up to ``goal`` if several could end it."""
        last, size, fits = [0] * (len(text) + 1), self.size, self.fits
        last[0] = before
        for end, piece in self.automaton.iter(text):
            if not last[end + 1]:
                left = last[end + 1 - size[piece]]
                if left and fits(left, piece):
                    last[end + 1] = piece
        at, found = len(text), []
        if goal is not None and last[at] != goal:
            raise ValueError("no path leads to this piece")
        while at:
            found.append(last[at])
            at -= size[last[at]]
        return found[::-1]

    def states(self, text: str, at: int) -> list[tuple[int, int]]:
        """The pieces that start before a boundary and end at or after it, as (end, piece)."""
        if not at:
            return [(0, START)]
        low = max(at - self.longest, 0)
        return [(low + end + 1, piece) for end, piece in self.automaton.iter(text[low:at + self.longest])
                if low + end + 1 - self.size[piece] < at <= low + end + 1]

    def transfer(self, text: str, begin: int, stop: int) -> np.ndarray:
        """The matrix of the chunk between two boundaries."""
        entries, exits = self.states(text, begin), self.states(text, stop)
        reached: dict[int, dict[int, np.ndarray]] = {}
        for k, (end, piece) in enumerate(entries):
            row = np.full(len(entries), NO_PATH)
            row[k] = 0
            reached.setdefault(end, {})[piece] = row
        for end, piece in self.automaton.iter(text[begin:stop + self.longest]):
            end += begin + 1
            start = end - self.size[piece]
            reached.pop(end - self.longest - 1, None)
            if start < stop:
                for left, counts in reached.get(start, {}).items():
                    if self.fits(left, piece):
                        here = reached.setdefault(end, {})
                        here[piece] = np.maximum(here[piece], counts + 1) if piece in here else counts + 1
        nowhere = np.full(len(entries), NO_PATH)
        return np.stack([reached.get(end, {}).get(piece, nowhere) for end, piece in exits], axis=1)

    def scan(self, text: str, chunk: int = CHUNK) -> list[int]:
        """The pieces of a long stretch, chunk by chunk."""
        chunk = max(chunk, 2 * self.longest)
        bounds = [*range(0, len(text) - chunk + 1, chunk), len(text)]
        if len(bounds) < 3:
            return self.trace(text)
        matrices = [self.transfer(text, a, b) for a, b in zip(bounds, bounds[1:])]
        totals = list(accumulate(matrices, combine))
        state = int(totals[-1][0].argmax())
        chosen = [state]
        for total, matrix in zip(totals[-2::-1], matrices[:0:-1]):
            state = int((total[0] + matrix[:, state]).argmax())
            chosen.append(state)
        ends = [(0, START), *(self.states(text, b)[k] for b, k in zip(bounds[1:], chosen[::-1]))]
        return [piece for (a, before), (b, goal) in zip(ends, ends[1:]) for piece in self.trace(text[a:b], before, goal)]

    def encode(self, stretch: str, chunk: int = CHUNK) -> list[int]:
        """Ids of a stretch, gaps written as the model's sign. Characters that no piece has become bytes."""
        if not self.unknown.search(stretch):
            return self.trace(stretch) if len(stretch) < 2 * chunk else self.scan(stretch, chunk)
        ids = []
        for k, part in enumerate(self.unknown.split(stretch)):
            ids += [self.bytes[b] for b in part.encode()] if k % 2 else self.encode(part, chunk)
        return ids
