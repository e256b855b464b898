"""Encode whole texts by encoding each distinct piece between spaces once.

The split patterns of byte-level BPE vocabularies always start a new word at a
single space between two visible characters.  Texts can therefore be cut there
without changing their tokens.  Natural text repeats most of its pieces, so a
batch needs only its distinct pieces encoded; numpy puts the results together.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SAFE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def by_bytes(batches: Iterable[pa.RecordBatch], column: str, limit: int) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of text, one row at least."""
    for batch in batches:
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), dtype=np.int64)
        part = np.cumsum(sizes) // limit
        starts = np.flatnonzero(np.diff(part, prepend=-1)) if len(part) else []
        for start, end in zip(starts, [*starts[1:], len(part)]):
            yield batch.slice(start, end - start)


class PieceEncoder:
    """Applies ``encode`` to the distinct pieces of a batch.

    ``encode`` takes a list of strings and returns for each its number of
    tokens, if ``lengths`` is to be called, or its token ids as bytes of the
    type ``dtype``, if ``ids`` is.  Results of up to ``max_pieces`` pieces are
    remembered; beyond that the memory starts afresh."""

    def __init__(self, encode: Callable[[list[str]], list], dtype: str = "<u4", max_pieces: int = 500_000):
        self.encode, self.dtype, self.max_pieces = encode, np.dtype(dtype), max_pieces
        self.known: dict[str, int | bytes] = {}

    def _pieces(self, pieces: list[str]) -> list:
        missing = [p for p in pieces if p not in self.known]
        if len(self.known) + len(missing) > self.max_pieces:
            self.known = {}
            missing = pieces
        found = dict(zip(missing, self.encode(missing))) if missing else {}
        out = [found[p] if p in found else self.known[p] for p in pieces]
        if len(found) <= self.max_pieces:
            self.known.update(found)
        return out

    def _split(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
        """Piece numbers of all texts in a row, where each text starts, and the distinct pieces."""
        lists = pc.split_pattern(texts, " ")
        offsets = np.asarray(lists.offsets, dtype=np.int64)
        coded = lists.flatten().dictionary_encode()
        codes = np.asarray(coded.indices, dtype=np.int64)
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        # A space is safe if no white space, text start or text end is next to it.
        opens = np.array([not w or w[0].isspace() for w in words])
        closes = np.array([not w or w[-1].isspace() for w in words])
        inner = np.ones(len(codes), bool)
        inner[offsets[:-1]] = False
        unsafe = np.zeros(len(codes), bool)
        unsafe[1:] = inner[1:] & (opens[codes[1:]] | closes[codes[:-1]])
        odd = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(unsafe)])[offsets]))

        pieces = [" " + w for w in words]
        number: dict[str, int] = {}

        def extra(piece: str) -> int:
            if piece not in number:
                number[piece] = len(pieces)
                pieces.append(piece)
            return number[piece]

        firsts = pc.take(coded.dictionary, pa.array(codes[offsets[:-1]])).to_pylist()
        codes[offsets[:-1]] = [extra(w) for w in firsts]
        if len(odd):
            parts, at, starts = [], 0, offsets.copy()
            shift = np.zeros(len(offsets), np.int64)
            for i in odd:
                head, *rest = SAFE_SPACE.split(texts[int(i)].as_py())
                own = np.array([extra(head), *(extra(" " + r) for r in rest)], np.int64)
                parts += [codes[at : offsets[i]], own]
                at = offsets[i + 1]
                shift[i + 1] = len(own) - (offsets[i + 1] - offsets[i])
            codes, offsets = np.concatenate([*parts, codes[at:]]), starts + np.cumsum(shift)
        used = np.bincount(codes, minlength=len(pieces)) > 0  # a word that only opens texts isn't used with a space
        return (np.cumsum(used) - 1)[codes], offsets, [p for p, u in zip(pieces, used.tolist()) if u]

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text."""
        if not len(texts):
            return np.zeros(0, np.int64)
        codes, offsets, pieces = self._split(texts)
        sizes = np.array(self._pieces(pieces), np.int64)
        return np.diff(np.concatenate([[0], np.cumsum(sizes[codes])])[offsets])

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all texts in a row, and where each text starts (with the end)."""
        if not len(texts):
            return np.zeros(0, self.dtype), np.zeros(1, np.int64)
        codes, offsets, pieces = self._split(texts)
        encoded = self._pieces(pieces)
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // self.dtype.itemsize
        starts = np.cumsum(sizes) - sizes
        flat = np.frombuffer(b"".join(encoded), self.dtype)
        each = sizes[codes]
        ends = np.cumsum(each)
        source = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts[codes] - ends + each, each)
        return flat[source], np.concatenate([[0], ends])[offsets]
