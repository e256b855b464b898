"""Byte-level BPE from a file of ranked byte strings: encode and decode texts.

The words of a batch are encoded together: each distinct word is a row of
bytes, and every step merges the lowest-ranked pair of every word, until no
word has a ranked pair left.  Decoding joins the byte strings of the ids.
"""

from __future__ import annotations

import base64
import hashlib
import os
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.pieces import PieceEncoder, by_bytes
from shelfcast.llm.tables import read_texts

#: The split pattern published with the vocabulary.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BATCH_BYTES = 16 << 20
NO_RANK = np.iinfo(np.int64).max


class BytePairs:
    """Ranked merges over arrays of ids; an id is the rank of its byte string."""

    def __init__(self, path: str, words: str = WORDS):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.words = regex.compile(words)
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.first = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        # every way to put a token together from two others, as left * size + right
        pairs = {ranks[t[:i]] * len(self.tokens) + ranks[t[i:]]: r for t, r in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}
        self.keys = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[k] for k in self.keys.tolist()], np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * len(self.tokens) + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.merged[at], NO_RANK)

    def fold(self, words: list[bytes]) -> list[np.ndarray]:
        """The ids of each word."""
        done: list[np.ndarray] = [np.zeros(0, np.int64)] * len(words)
        by_size: dict[int, list[int]] = {}
        for i, word in enumerate(words):
            by_size.setdefault(len(word), []).append(i)
        for size, rows in by_size.items():
            if size > 64:
                for i in rows:
                    done[i] = self.fold_long(words[i])
                continue
            ids = self.first[np.frombuffer(b"".join(words[i] for i in rows), np.uint8).reshape(-1, size)]
            ranks = self.rank(ids[:, :-1], ids[:, 1:]) if size > 1 else np.zeros((len(rows), 0), np.int64)
            own = np.array(rows)
            while len(own):
                best = ranks.min(axis=1, initial=NO_RANK)
                for i, row in zip(own[best == NO_RANK].tolist(), ids[best == NO_RANK]):
                    done[i] = row
                more = best != NO_RANK
                own, ids, ranks, best = own[more], ids[more], ranks[more], best[more]
                if not len(own):
                    break
                # merge the leftmost pair of the lowest rank in each row, which so gets one id shorter
                line, at = np.arange(len(own)), ranks.argmin(axis=1)
                ids[line, at] = best
                keep = np.ones(ids.shape, bool)
                keep[line, at + 1] = False
                ids = ids[keep].reshape(len(own), -1)
                ranks = ranks[keep[:, 1:]].reshape(len(own), -1)
                left, right = at > 0, at < ranks.shape[1]
                ranks[line[left], at[left] - 1] = self.rank(ids[line[left], at[left] - 1], ids[line[left], at[left]])
                ranks[line[right], at[right]] = self.rank(ids[line[right], at[right]], ids[line[right], at[right] + 1])
        return done

    def fold_long(self, word: bytes) -> np.ndarray:
        """The same for one long word: a heap of pairs over linked ids."""
        import heapq

        ids = self.first[np.frombuffer(word, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        pairs = dict(zip(self.keys.tolist(), self.merged.tolist())) if not hasattr(self, "_pairs") else self._pairs
        self._pairs = pairs
        size = len(self.tokens)
        heap = [(r, i, a, b) for i, (a, b) in enumerate(zip(ids, ids[1:])) if (r := pairs.get(a * size + b)) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j >= len(ids) or ids[j] != b:
                continue  # one of the two was merged meanwhile
            ids[i], ids[j] = rank, -1
            after[i] = after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < len(ids) and (r := pairs.get(ids[left] * size + ids[right])) is not None:
                    heapq.heappush(heap, (r, left, ids[left], ids[right]))
        return np.array([i for i in ids if i >= 0], np.int64)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        split = [self.words.findall(text) for text in texts]
        distinct = list({word for words in split for word in words})
        ids = dict(zip(distinct, (row.astype("<u4").tobytes() for row in self.fold([word.encode() for word in distinct]))))
        return [b"".join([ids[word] for word in words]) for words in split]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@cache
def byte_pairs(path: str) -> tuple[BytePairs, PieceEncoder]:
    """The vocabulary and an encoder on it, once per Python worker."""
    pairs = BytePairs(path)
    return pairs, PieceEncoder(pairs.encode, "<u4")


def encode_texts(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = True) -> DataFrame:
    """(id, n_tokens, ids_sha256, decoded_sha256[, ids]) for every row.

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers, and
    the digests are over these bytes and over the bytes decoded from them.  A
    null or empty text has no ids; a null id stays null; repeated rows are
    encoded row by row; other columns are ignored.
    """

    def encode(batches):
        pairs, encoder = byte_pairs(ranks_path)
        for batch in by_bytes(batches, "text", BATCH_BYTES):
            ids, starts = encoder.ids(batch.column("text"))
            own = [ids[a:b] for a, b in zip(starts[:-1], starts[1:])]
            columns = [
                batch.column("id"),
                pa.array(np.diff(starts)),
                pa.array([hashlib.sha256(x.tobytes()).hexdigest() for x in own], pa.string()),
                pa.array([hashlib.sha256(pairs.decode(x)).hexdigest() for x in own], pa.string()),
            ]
            if with_ids:
                columns.append(pa.array([x.tobytes() for x in own], pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"][: len(columns)])

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string" + ", ids binary" * with_ids).withColumnRenamed("id", id_col)


def document_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of the token ids of all documents, and of the texts decoded from them."""
    return encode_texts(read_texts(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), with_ids=False)
