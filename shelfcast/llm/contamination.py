"""Find test items in training texts with a positional inverted index.

The index is cut into shards of whole texts.  A shard stores for each of its
words the places where it stands, so building it moves no text between tasks.
A search looks up the rarest words of each phrase only, shifts their lists by
the words' places in the phrase and intersects them, shard by shard.  What is
left is compared word for word with the text.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from shelfcast.llm.pieces import by_bytes
from shelfcast.llm.tables import read_table, read_texts, stored

#: How many words in a row of an item make a leak.
WINDOW = 10
#: How many of a window's rarest words are looked up in the index.
RAREST = 3
#: How many words may be added or missing between the rarest words of a near match.
DRIFT = 3

SHARD_BYTES = 16 << 20
#: How many text keys, of 8 bytes, may be broadcast.
MAX_KEYS = 1_000_000
#: A place is the text's number in its shard, times TEXT, and FIRST plus the word's number.
TEXT, FIRST = 1 << 32, 1 << 31

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_IN_WORD = np.array([b >= 128 or chr(b).isdigit() or "a" <= chr(b) <= "z" for b in range(256)])


def words_of(text: str) -> list[str]:
    """Runs of digits, letters and characters beyond ASCII, with only A-Z in lower case."""
    return WORD.findall(text.encode().lower().decode())


def word_starts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All texts in a row as bytes in lower case, which of these are in words, where words start, and where texts do (with the end)."""
    texts = texts.cast(pa.string())
    offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset) if len(texts) else np.zeros(1, np.int32)
    data = _LOWER[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]]
    offsets = offsets - offsets[0]
    inside = _IN_WORD[data]
    goes_on = np.concatenate([[False], inside])
    goes_on[offsets] = False
    return data, inside, np.flatnonzero(inside & ~goes_on[:-1]), offsets


def flat_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in a row, as ``words_of`` finds them, and the number of words before each text and the end."""
    data, inside, starts, offsets = word_starts(texts)
    ends = np.append((np.cumsum(inside, dtype=np.int32) - 1)[starts], inside.sum()).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(data[inside]))
    return words, np.searchsorted(starts, offsets)


@F.arrow_udf(LongType())
def count_words(texts: pa.Array) -> pa.Array:
    parts = by_bytes([pa.RecordBatch.from_arrays([texts], ["text"])], "text", SHARD_BYTES)
    counts = [np.diff(np.searchsorted(*word_starts(part.column("text"))[2:])) for part in parts]
    return pa.array(np.concatenate([np.zeros(0, np.int64), *counts]))


def word_index(texts: DataFrame) -> DataFrame:
    """(shard, term, n, places) of every word of (key, text).

    Each shard also has a row with a null term, whose places are the keys of
    its texts in order."""

    def shards(batches):
        task = TaskContext.get().partitionId() << 32
        for shard, batch in enumerate(by_bytes(batches, "text", SHARD_BYTES), task):
            words, before = flat_words(batch.column("text"))
            number = np.repeat(np.arange(len(batch)), np.diff(before))
            places = number * TEXT + FIRST + np.arange(len(words)) - before[number]
            coded = words.dictionary_encode()
            codes = np.asarray(coded.indices)
            counts = np.bincount(codes, minlength=len(coded.dictionary))
            values = np.concatenate([places[np.argsort(codes, kind="stable")], np.asarray(batch.column("key"))])
            counts = np.append(counts, len(batch))
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(values, pa.int64()))
            terms = pa.concat_arrays([coded.dictionary, pa.array([None], pa.string())])
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(terms), shard), pa.int64()), terms, pa.array(counts, pa.int64()), lists], ["shard", "term", "n", "places"])

    return texts.mapInArrow(shards, "shard long, term string, n long, places array<long>")


def rarest_words(items: DataFrame, index: DataFrame, window: int) -> DataFrame:
    """(item, anchor, place, term, n_terms): the rarest words of every window of (item, words).

    Windows with a word that the index lacks can't occur and are left out."""
    places = items.select("item", F.posexplode("words").alias("place", "term"))
    counts = index.join(places.select("term").distinct(), "term").groupBy("term").agg(F.sum("n").alias("n"))
    ranked = places.join(counts, "term", "left").groupBy("item").agg(F.array_sort(F.collect_list(F.struct("place", "n", "term"))).alias("words"))
    by_count = F.transform("words", lambda w: F.struct(w.n.alias("n"), w.place.alias("place"), w.term.alias("term")))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    windows = F.transform(starts, lambda i: F.slice(by_count, i, window))
    known = F.filter(windows, lambda w: ~F.exists(w, lambda x: x.n.isNull()))
    anchors = F.array_distinct(F.transform(known, lambda w: F.slice(F.array_sort(w), 1, RAREST)))
    return (
        ranked.select("item", F.posexplode(anchors).alias("anchor", "terms"))
        .select("item", "anchor", F.size("terms").alias("n_terms"), F.posexplode("terms").alias("rank", "w"))
        .select("item", "anchor", "n_terms", "rank", "w.place", "w.term")
    )


def near_places(items: DataFrame, index: DataFrame, window: int) -> DataFrame:
    """(key, item, shifts): where the rarest words of a window stand as in the item, or up to DRIFT words off.

    A shift is the number of the text's word that meets the item's first word."""
    anchors = stored(rarest_words(items, index, window), "rarest-words")  # with a known size, so that Spark can choose to broadcast it
    own = F.transform("places", lambda p: p - F.col("place"))
    around = lambda places: F.flatten(F.transform(places, lambda p: F.sequence(p - DRIFT, p + DRIFT)))
    lists = index.join(anchors, "term").select("shard", "item", "anchor", "n_terms", F.struct("rank", own.alias("at")).alias("found"))
    met = lists.groupBy("shard", "item", "anchor", "n_terms").agg(F.array_sort(F.collect_list("found")).alias("found")).where(F.size("found") == F.col("n_terms"))
    shared = F.aggregate(F.slice("found", 2, RAREST), F.col("found")[0]["at"], lambda left, x: F.array_intersect(left, around(x["at"])))
    at = met.select("shard", "item", F.explode(shared).alias("at"))
    keys = index.where("term is null").select("shard", F.posexplode("places").alias("number", "key"))
    number = F.floor(F.col("at") / F.lit(TEXT)).cast("int")
    shift = (F.pmod("at", F.lit(TEXT)) - FIRST).cast("int")
    return at.select("shard", "item", number.alias("number"), shift.alias("shift")).join(keys, ["shard", "number"]).groupBy("key", "item").agg(F.collect_set("shift").alias("shifts"))


def leaked_words(text: str, candidates: list, window: int) -> tuple[int, list[str], list[str]]:
    """How many words of the text stand in windows of the items, which items these are, and which are only near."""
    words, hit, exact, near = words_of(text), set(), set(), set()
    for item, own, shifts in candidates:
        least = min(window, len(own))
        for shift in shifts:
            run = 0
            for place in range(max(0, -shift), min(len(own), len(words) - shift) + 1):
                if place < len(own) and place + shift < len(words) and own[place] == words[place + shift]:
                    run += 1
                    continue
                if run >= least:
                    hit.update(range(place + shift - run, place + shift))
                    exact.add(item)
                run = 0
        near.add(item)
    return len(hit), sorted(exact), sorted(near - exact)


def find_leaks(docs: DataFrame, items: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """(id, n_words, n_hit, items, near_items), one row for every row of ``docs``.

    ``n_hit`` counts the words inside any occurrence of ``window`` words in a
    row of an item; a shorter item counts as a whole.  ``items`` holds the ids,
    as sorted strings, of the items with such windows.  ``near_items`` holds
    those that have none, but the rarest words of one of whose windows stand
    together, up to DRIFT words off their places.

    Null and empty texts have no words and no items, and an item without words
    is never found.  An item with a null id is named by the empty string, and
    rows of ``items`` with one id count as one item.  Null and repeated ids of
    ``docs`` stay row by row.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(text).alias("key"))
    index = stored(word_index(rows.select("key", "text")), "word-index", compression="zstd")
    name = F.coalesce(F.col(item_id).cast("string"), F.lit(""))
    split = F.udf(lambda text: words_of(text or ""), "array<string>", useArrow=True)
    phrases = stored(items.select(name.alias("name"), split(F.col(item_text)).alias("words")).distinct().withColumn("item", F.monotonically_increasing_id()), "item-words")
    places = near_places(phrases.select("item", "words"), index, window).join(phrases, "item")
    candidates = stored(places.groupBy("key").agg(F.collect_list(F.struct("name", "words", "shifts")).alias("candidates")), "leak-candidates")
    check = F.udf(
        lambda text, found: leaked_words(text, [(c["name"], c["words"], c["shifts"]) for c in found], window) if found else (0, [], []),
        "n_hit long, items array<string>, near_items array<string>",
        useArrow=True,
    )
    # Only texts with candidates move to meet them, as long as their keys are few enough to broadcast.
    keys = candidates.select("key")
    if keys.count() <= MAX_KEYS:
        rows = rows.join(F.broadcast(keys.withColumnRenamed("key", "known")), F.col("key") == F.col("known"), "left")
        wanted = F.when(F.col("known").isNotNull(), F.col("text"))
    else:
        wanted = F.col("text")
    found = rows.select("id", "key", wanted.alias("text"), count_words("text").alias("n_words")).join(candidates, "key", "left").select("id", "n_words", check("text", "candidates").alias("found"))
    return found.select(F.col("id").alias(id_col), "n_words", "found.*")


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and how many of their words."""
    leaks = find_leaks(read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark"))
    return leaks.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )
