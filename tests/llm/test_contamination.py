import random

import pyarrow as pa
import pytest

from shelfcast.llm import contamination
from shelfcast.llm.contamination import find_leaks, flat_words, words_of


def test_flat_words_match_a_plain_split():
    texts = ["", "Don't STOP", "é É ß x-y", "  ", "a", "b c", "日本 Kelvin K İ_9"]
    for start in (0, 2):
        words, before = flat_words(pa.array(texts).slice(start))
        assert words.to_pylist() == [w for t in texts[start:] for w in words_of(t)]
        assert before.tolist() == [sum(len(words_of(t)) for t in texts[start:i]) for i in range(start, len(texts) + 1)]
    assert flat_words(pa.array([], pa.string()))[1].tolist() == [0]


def plain_leaks(text, items, window):
    """Every window of every item, held against every place of the text."""
    words, hit, found = words_of(text or ""), set(), set()
    for item, own in ((i, words_of(t or "")) for i, t in items):
        size = min(window, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for at in range(len(words) - size + 1):
            if tuple(words[at : at + size]) in windows:
                hit.update(range(at, at + size))
                found.add("" if item is None else str(item))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("shard_bytes, max_keys", [(64, 1000), (1 << 24, 0)])
def test_leaks_match_a_plain_search(spark, monkeypatch, shard_bytes, max_keys):
    monkeypatch.setattr(contamination, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(contamination, "MAX_KEYS", max_keys)
    # Made-up texts of few different words, so that windows occur by chance, overlap and repeat.
    chance = random.Random(2)
    speak = lambda n, words="abc": " ".join(chance.choices(words, k=n))
    items = [(i, speak(chance.randrange(1, 9))) for i in range(12)] + [(12, None), (13, "?!"), (None, "a b c a b"), (3, "a a a a a a")]
    docs = [(i, speak(chance.randrange(40), "abcd")) for i in range(60)] + [(61, None), (62, ""), (None, "A, b; C a B."), (7, "a a a a a a a a a")]
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), window=4).collect()
    key = lambda r: str(r)
    wanted = [(i, *plain_leaks(t, items, 4)) for i, t in docs]
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found), key=key) == sorted(wanted, key=key)


def test_near_matches(spark):
    phrase = "one two three four five six seven eight nine ten eleven twelve".split()
    texts = {
        1: phrase,
        2: phrase[:5] + ["added"] + phrase[5:],
        3: phrase[::-1],
        4: ["filler"] * 3 + phrase[:10],
        5: ["other", "words"],
    }
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in texts.items()], "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(phrase))], "item_id long, text string")
    found = {r.doc_id: (r["items"], r.near_items) for r in find_leaks(docs, items).collect()}
    assert found == {1: (["1"], []), 2: ([], ["1"]), 3: ([], []), 4: (["1"], []), 5: ([], [])}


def test_leaks_of_odd_rows(spark, odd_docs, no_docs):
    items = spark.createDataFrame([(1, "the lazy dog"), (2, "here")], "item_id long, text string")
    found = find_leaks(odd_docs, items).collect()
    assert sorted((r.doc_id or 0, r.n_hit) for r in found if r.n_hit) == [(0, 1), (1, 3), (2, 3), (2, 3)] and len(found) == odd_docs.count()
    assert find_leaks(no_docs, items).count() == 0
    assert [r.n_hit for r in find_leaks(odd_docs, items.limit(0)).collect()] == [0] * odd_docs.count()
