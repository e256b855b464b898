"""Join texts that share most of their word n-grams.

MinHash banding finds the candidates: texts with the same values in any band
share a bucket, and bands and rows are chosen so that pairs at the threshold
are found with the wanted probability.  All different texts of a bucket are
compared on their full n-gram sets, block by block, and each pair only in the
first bucket that it shares.  Blocks return one row for each linked text, not
one for each link, so a large group costs time but no room.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.components import components
from shelfcast.llm.pieces import by_bytes
from shelfcast.llm.tables import mark_wanted, read_texts, stored

THRESHOLD, WORDS = 0.8, 5
#: The share of pairs at the threshold that must meet in a bucket, and how many hashes a text may cost.
RECALL, MAX_HASHES = 0.999, 96
#: Bytes of text, and texts, in a block; two blocks are compared in one group of rows.
BLOCK_BYTES, BLOCK_TEXTS = 8 << 20, 2048
BATCH_BYTES = 8 << 20


def choose_bands(threshold: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """(bands, rows): as many rows as the hashes allow, for the fewest false candidates."""
    best = None
    for rows in range(1, max_hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows)) if threshold < 1 else 1
        if bands * rows <= max_hashes:
            best = bands, rows
    if best is None:
        raise ValueError("max_hashes is too small for this threshold and recall")
    return best


def n_grams(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all word n-grams of all texts in a row, and where each text starts (with the end).

    Words stand between white space and are compared in lower case.  A text
    with fewer words has one n-gram of all its words, and one without words none."""
    lists = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(texts)))
    offsets = np.asarray(lists.offsets, np.int64)
    coded = lists.flatten().dictionary_encode()
    words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
    # an empty text splits into one empty word; it counts as the word 0
    values = np.array([int.from_bytes(hashlib.blake2b(w.encode(), digest_size=8).digest(), "little") if w else 0 for w in words], np.uint64)
    own = values[np.asarray(coded.indices, np.int64)] if len(words) else np.zeros(0, np.uint64)
    counts = np.diff(offsets)
    empty = (counts == 0) | ((counts == 1) & (np.append(own, np.uint64(0))[np.minimum(offsets[:-1], len(own))] == 0))
    grams = np.zeros(len(own) + size, np.uint64)
    padded = np.concatenate([own, np.zeros(size, np.uint64)])
    left = np.repeat(offsets[1:], counts) - np.arange(len(own))  # words from here to the end of the text
    for i in range(size):
        part = padded[i : i + len(own)]
        grams[: len(own)] = grams[: len(own)] * np.uint64(0x9E3779B97F4A7C15) + np.where(left > i, part, np.uint64(0))
    grams = grams[: len(own)]
    grams ^= grams >> np.uint64(31)
    sizes = np.where(empty, 0, np.maximum(counts - size + 1, 1))
    first = np.repeat(offsets[:-1], counts)
    keep = (np.arange(len(own)) - first) < np.repeat(sizes, counts)
    return grams[keep], np.concatenate([[0], np.cumsum(sizes)])


def band_hashes(grams: np.ndarray, starts: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash for each band of each text; texts need an n-gram."""
    random = np.random.default_rng(20_011)
    factors = random.integers(1, 2**63, bands * rows, np.uint64) * np.uint64(2) + np.uint64(1)
    shifts = random.integers(0, 2**63, bands * rows, np.uint64)
    out = np.zeros((len(starts) - 1, bands), np.uint64)
    for i, (factor, shift) in enumerate(zip(factors, shifts)):
        mixed = grams * factor + shift
        mixed ^= mixed >> np.uint64(32)
        least = np.minimum.reduceat(mixed, starts[:-1])
        out[:, i // rows] = (out[:, i // rows] ^ least) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(i)
    return out


def text_buckets(texts: DataFrame, bands: int, rows: int, size: int) -> DataFrame:
    """(node, bytes, buckets) of every distinct text, with a bucket for each band; texts without words are left out."""

    def hashes(batches):
        for batch in by_bytes(batches, "text", BATCH_BYTES):
            grams, starts = n_grams(batch.column("text"), size)
            some = np.flatnonzero(np.diff(starts))
            if len(some):
                own = band_hashes(grams, np.append(starts[some], starts[-1]), bands, rows).view(np.int64)
                lists = pa.ListArray.from_arrays(np.arange(0, own.size + 1, bands, dtype=np.int32), pa.array(own.ravel()))
                kept = batch.take(pa.array(some))
                yield pa.RecordBatch.from_arrays([kept.column("node"), pc.binary_length(kept.column("text")).cast(pa.int64()), lists], ["node", "bytes", "buckets"])

    found = texts.mapInArrow(hashes, "node binary, bytes long, buckets array<bigint>")
    return found.groupBy("node").agg(F.first("bytes").alias("bytes"), F.first("buckets").alias("buckets"))


def crowded_buckets(hashed: DataFrame) -> DataFrame:
    """(bucket, band, n_blocks) of the buckets with several texts; of buckets with the same texts, only the first band's."""
    members = hashed.select("node", "bytes", F.posexplode("buckets").alias("band", "bucket"))
    sized = members.groupBy("bucket").agg(
        F.min("band").alias("band"),
        F.count("*").alias("n"),
        F.sum("bytes").alias("bytes"),
        F.bit_xor(F.xxhash64("node")).alias("print_a"),
        F.bit_xor(F.xxhash64(F.lit(1), "node")).alias("print_b"),
    )
    first = sized.where("n > 1").groupBy("n", "bytes", "print_a", "print_b").agg(F.min(F.struct("band", "bucket")).alias("first"))
    return first.select("first.bucket", "first.band", F.ceil(F.greatest(F.col("bytes") / BLOCK_BYTES, F.col("n") / BLOCK_TEXTS)).alias("n_blocks"))


def count_links(members: DataFrame, threshold: float, size: int) -> DataFrame:
    """(node, root, n_links) from (bucket, band, n_blocks, node, text, buckets).

    A text has a row for each two blocks in which it has links: their number,
    and a text that it is tied to by them.  Links of a pair that shares an
    earlier band are left to that band's bucket."""
    own = F.pmod(F.xxhash64("node"), "n_blocks")
    dealt = members.withColumn("block", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1)))
    key = F.struct("bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    def compare(table: pa.Table) -> pa.Table:
        grams, starts = n_grams(table["text"].combine_chunks(), size)
        sets = [np.unique(grams[a:b]) for a, b in zip(starts[:-1], starts[1:])]
        order = np.argsort([len(s) for s in sets], kind="stable")
        sizes = np.array([len(sets[i]) for i in order])
        codes = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)[1]
        ends = np.cumsum(sizes)
        begins = ends - sizes
        blocks = np.asarray(table["block"])[order]
        across = table["block"][0] != table["other"][0]
        band = table["band"][0].as_py()
        earlier = np.asarray(table["buckets"].combine_chunks().flatten()).reshape(len(order), -1)[order, :band]
        present = np.zeros(codes.max() + 1, np.int64)
        n_links, roots = np.zeros(len(order), np.int64), np.arange(len(order))
        for i in range(1, len(order)):
            # a much smaller set can't be similar enough
            low = int(np.searchsorted(sizes[:i], threshold * sizes[i]))
            new = ~(earlier[low:i] == earlier[i]).any(axis=1)
            if across:
                new &= blocks[low:i] != blocks[i]
            others = np.flatnonzero(new) + low
            if not len(others):
                continue
            present[codes[begins[i] : ends[i]]] = 1
            stops = np.cumsum(sizes[others])
            places = np.arange(stops[-1]) + np.repeat(ends[others] - stops, sizes[others])
            shared = np.add.reduceat(present[codes[places]], stops - sizes[others])
            present[codes[begins[i] : ends[i]]] = 0
            linked = others[shared >= threshold * (sizes[others] + sizes[i] - shared)]
            if len(linked):
                n_links[i] += len(linked)
                n_links[linked] += 1
                tied = np.unique(np.append(roots[linked], roots[i]))
                roots[i] = tied[0]
                if len(tied) > 1:
                    roots[np.isin(roots, tied)] = tied[0]
        some = np.flatnonzero(n_links)
        nodes = table["node"].combine_chunks().take(pa.array(order))
        return pa.table({"node": nodes.take(pa.array(some)), "root": nodes.take(pa.array(roots[some])), "n_links": n_links[some]})

    # one key of its own, as Spark would else leave all blocks of a bucket in one task
    return dealt.groupBy(key.alias("group")).applyInArrow(compare, "node binary, root binary, n_links long")


def near_copy_classes(docs: DataFrame, threshold: float = THRESHOLD, size: int = WORDS, recall: float = RECALL, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, class_id, n_links) for every row of ``docs``.

    Rows have the same class if their texts are equal or tied by links, pairs
    of texts with a similarity of ``threshold`` or more.  ``class_id`` is the
    smallest id of the class.  ``n_links`` counts the other different texts that
    a text is linked to.
    A null text counts as empty; texts without words are equal to each other
    only if they are the same.  Null ids stay null and name no class unless
    the class has no other; repeated rows are returned as often as they come.
    """
    bands, rows = choose_bands(threshold, recall, MAX_HASHES)
    text = F.coalesce(text_col, F.lit(""))
    all_rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.unhex(F.md5(text)).alias("node"))
    hashed = stored(text_buckets(all_rows.select("node", "text"), bands, rows, size), "buckets")
    crowded = stored(crowded_buckets(hashed), "crowded-buckets")
    members = stored(hashed.select("node", F.explode("buckets").alias("bucket")).join(crowded, "bucket"), "bucket-members")
    # most texts share no bucket; they stay where they are
    near = mark_wanted(all_rows.select("node", "text"), members, "node").where("wanted").drop("wanted")
    texts = near.join(members.select("node").distinct(), "node").groupBy("node").agg(F.first("text").alias("text")).join(hashed.select("node", "buckets"), "node")
    links = stored(count_links(members.join(texts, "node"), threshold, size), "links")
    groups = components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))

    ends = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    nodes = all_rows.select("id", "node").join(groups.join(ends, "node"), "node", "left").withColumn("root", F.coalesce("root", "node"))
    named = nodes.groupBy("root").agg(F.min("id").alias("class_id"))
    return nodes.join(named, "root").select(F.col("id").alias(id_col), "class_id", F.coalesce("n_links", F.lit(0)).alias("n_links"))


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-copy class of every document: five-word n-grams, similarity of 0.8 or more."""
    return near_copy_classes(read_texts(spark, data_dir))
