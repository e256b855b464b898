"""Pack documents into sequences of fixed length, with related texts side by side.

Documents are cut into full windows, which are sequences of their own, and a
tail.  Tails are sorted by a lexical key and dealt into shards; each shard has a
BM25 index of its tails.  A sequence starts with an unused tail, its neighbours
follow from the best score down, and the last is cut where the sequence ends;
the rest of it opens the next sequence.  So only the end of a task's work can
fall short, and that is cut into powers of two, which need no padding.
"""

from __future__ import annotations

import json
import os
import zlib
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.byte_pairs import WORDS
from shelfcast.llm.pieces import PieceEncoder, by_bytes
from shelfcast.llm.tables import read_texts, stored

WINDOW, END_ID = 2048, 1
#: Tails that share an index.
SHARD = 512
#: BM25's usual constants.
K1, B = 1.2, 0.75
BATCH_BYTES = 16 << 20


@cache
def piece_ids(path: str) -> PieceEncoder:
    """Token ids by a byte-level BPE file of the tokenizers library; one for each Python worker.

    The ids of such a file are the ranks of its tokens, so the faster tiktoken
    gives the same result.  Pieces are encoded in one long text and told apart
    by the bytes of their tokens."""
    import tiktoken

    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes written as themselves
    hidden = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): rank for token, rank in spec["model"]["vocab"].items() if token not in special}
    encoding = tiktoken.Encoding("texts", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)
    sizes = np.zeros(encoding.n_vocab, np.int64)
    for token, rank in ranks.items():
        sizes[rank] = len(token)

    def encode(pieces: list[str]) -> list[bytes]:
        plain = [p[:1] == " " and len(p) > 1 and not p[1].isspace() and not p[-1].isspace() and not any(s in p for s in special) for p in pieces]
        joined = [p for p, one in zip(pieces, plain) if one]
        found = []
        for i in range(0, len(joined), 10_000):
            part = joined[i : i + 10_000]
            ids = encoding.encode_to_numpy("".join(part), disallowed_special=())
            ends = np.searchsorted(np.cumsum(sizes[ids]), np.cumsum([len(p.encode()) for p in part])) + 1
            raw, at = ids.astype("<u4").tobytes(), 0
            for end in (4 * ends).tolist():
                found.append(raw[at:end])
                at = end
        own = iter(found)
        return [next(own) if one else np.array(encoding.encode(p, allowed_special="all"), "<u4").tobytes() for p, one in zip(pieces, plain)]

    return PieceEncoder(encode)


def cut_documents(docs: DataFrame, tokenizer_path: str, window: int, end_id: int) -> DataFrame:
    """(id, start, length, ids_crc32, doc_tokens, topic, ids): the windows and tails of (id, text).

    Only tails have ids (little-endian unsigned 32-bit) and a topic, the least
    hash of their tokens, which similar texts tend to share."""

    def cut(batches):
        encoder = piece_ids(tokenizer_path)
        for batch in by_bytes(batches, "text", BATCH_BYTES):
            flat, starts = encoder.ids(batch.column("text"))
            rows, own = [], []
            for i, (a, b) in enumerate(zip(starts[:-1].tolist(), starts[1:].tolist())):
                ids = np.append(flat[a:b], np.uint32(end_id)).astype("<u4")
                for start in range(0, len(ids), window):
                    part = ids[start : start + window]
                    tail = len(part) < window
                    own.append(i)
                    rows.append((start, len(part), zlib.crc32(part), len(ids), int((part * np.uint32(2654435761)).min()) if tail else None, part.tobytes() if tail else None))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (*[pa.int64()] * 5, pa.binary()))]
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(own)), *columns], ["id", "start", "length", "ids_crc32", "doc_tokens", "topic", "ids"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(cut, f"id {kind}, start long, length long, ids_crc32 long, doc_tokens long, topic long, ids binary")


class Neighbours:
    """A BM25 index over the token ids of some texts."""

    def __init__(self, texts: list[np.ndarray]):
        self.terms, counts = zip(*(np.unique(t, return_counts=True) for t in texts))
        sizes = np.array([len(t) for t in self.terms])
        term, owner, count = np.concatenate(self.terms), np.repeat(np.arange(len(texts)), sizes), np.concatenate(counts)
        order = np.argsort(term, kind="stable")
        self.owner = owner[order]
        self.known, self.first, held = np.unique(term[order], return_index=True, return_counts=True)
        self.held = held
        length = np.array([len(t) for t in texts])
        idf = np.log1p((len(texts) - held + 0.5) / (held + 0.5))
        damped = count * (K1 + 1) / (count + K1 * (1 - B + B * length / length.mean())[owner])
        self.weight = damped[order] * np.repeat(idf, held)

    def scores(self, i: int) -> np.ndarray:
        """How well each text answers text i."""
        at = np.searchsorted(self.known, self.terms[i])
        first, held = self.first[at], self.held[at]
        ends = np.cumsum(held)
        postings = np.arange(ends[-1]) + np.repeat(first - ends + held, held)
        return np.bincount(self.owner[postings], self.weight[postings], minlength=len(self.terms))


def fill_windows(texts: list[np.ndarray], window: int):
    """Yield windows as lists of (text, start, length); all but the last are full."""
    index = Neighbours(texts)
    unused = np.ones(len(texts), bool)
    now: list[tuple[int, int, int]] = []
    room, seed, begin = window, 0, 0
    while True:
        unused[seed] = False
        now.append((seed, begin, len(texts[seed]) - begin))
        room -= now[-1][2]
        cut = None
        if room and unused.any():
            scores = np.where(unused, index.scores(seed), -1)
            for other in np.argsort(-scores, kind="stable")[: int(unused.sum())].tolist():
                unused[other] = False
                take = min(room, len(texts[other]))
                now.append((other, 0, take))
                room -= take
                if not room:
                    cut = (other, take) if take < len(texts[other]) else None
                    break
        yield now
        if cut is None and not unused.any():
            return
        now, room = [], window
        seed, begin = cut or (int(unused.argmax()), 0)


def pack_tails(tails: DataFrame, window: int, shard: int) -> DataFrame:
    """(id, start, length, ids_crc32, doc_tokens, sequence_id, offset) from sorted tails."""
    names = ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def pack(batches):
        sequence = TaskContext.get().partitionId() << 40
        held: list[tuple] = []
        carried = 0  # pieces of a short window, which come first in held

        def packed(rows: list[tuple], last: bool) -> tuple[list[tuple], list[tuple]]:
            """The pieces of the rows' windows; a short last window is kept for the next shard."""
            nonlocal sequence
            texts = [np.frombuffer(r[3], "<u4") for r in rows]
            out, left = [], []
            for pieces in fill_windows(texts, window):
                size = sum(n for _, _, n in pieces)
                if size < window and not last:
                    left = [(rows[i][0], rows[i][1] + a, rows[i][2], texts[i][a : a + n].tobytes()) for i, a, n in pieces]
                    continue
                room, offset = window if size == window else 1 << size.bit_length() - 1, 0
                for i, a, n in pieces:
                    while n:
                        if offset == room:
                            sequence, size, offset = sequence + 1, size - room, 0
                            room = 1 << size.bit_length() - 1
                        take = min(n, room - offset)
                        out.append((rows[i][0], rows[i][1] + a, take, zlib.crc32(texts[i][a : a + take]), rows[i][2], 2 * sequence, offset))
                        a, n, offset = a + take, n - take, offset + take
                sequence += 1
            return out, left

        for batch in batches:
            id_type = batch.schema.field("id").type
            held += zip(*(batch.column(c).to_pylist() for c in ("id", "start", "doc_tokens", "ids")))
            while len(held) >= carried + 2 * shard:
                out, left = packed(held[: carried + shard], False)
                held, carried = left + held[carried + shard :], len(left)
                yield pa.RecordBatch.from_arrays([pa.array(c, id_type if not k else pa.int64()) for k, c in enumerate(zip(*out))], names) if out else pa.RecordBatch.from_pylist([], pa.schema([(n, id_type if n == "id" else pa.int64()) for n in names]))
        if held:
            out, _ = packed(held, True)
            yield pa.RecordBatch.from_arrays([pa.array(c, id_type if not k else pa.int64()) for k, c in enumerate(zip(*out))], names)

    kind = tails.schema["id"].dataType.simpleString()
    return tails.select("id", "start", "doc_tokens", "ids").mapInArrow(pack, f"id {kind}, " + ", ".join(f"{n} long" for n in names[1:]))


def pack_documents(docs: DataFrame, tokenizer_path: str, window: int = WINDOW, end_id: int = END_ID, shard: int = SHARD, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each piece: id, start, length, ids_crc32, doc_tokens, sequence_id, offset.

    Every token of every row, with ``end_id`` after its text, lies in exactly
    one piece.  A null or empty text is its end id alone; a null id stays
    null; repeated rows are packed each; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    cuts = stored(cut_documents(rows, tokenizer_path, window, end_id), "cut-documents")
    full = cuts.where("ids is null").select("id", "start", "length", "ids_crc32", "doc_tokens", (2 * F.monotonically_increasing_id() + 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    # A frequent topic spreads over several ranges, as the other columns are part of the order.
    order = ["topic", F.xxhash64("id", "start"), "ids"]
    tails = cuts.where("ids is not null").repartitionByRange(*order[:2]).sortWithinPartitions(*order)
    return full.unionByName(pack_tails(tails, window, shard)).withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 2,048 tokens."""
    return pack_documents(read_texts(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
