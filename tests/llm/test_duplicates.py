from itertools import combinations

import pytest
from pyspark.sql import functions as F

from shelfcast.llm import near_copies, tables
from shelfcast.llm.components import components
from shelfcast.llm.copies import copy_groups
from shelfcast.llm.near_copies import choose_bands, near_copy_classes
from shelfcast.llm.repeated_lines import drop_repeated_lines


@pytest.mark.parametrize("digest", [None, F.length, lambda text: F.lit(0)])
def test_copies_are_right_for_any_digest(odd_docs, digest):
    found = copy_groups(odd_docs, **({"digest": digest} if digest else {})).collect()
    texts = [(r.doc_id, r.text or "") for r in odd_docs.collect()]
    wanted = []
    for i, text in texts:
        group = [j for j, other in texts if other == text]
        keep = max((j for j in group if j is not None), default=None)
        wanted.append((i, keep, len(group), i == keep))
    key = lambda r: tuple((x is None, x) for x in r)
    assert sorted((tuple(r)[:4] for r in found), key=key) == sorted(wanted, key=key)


def test_near_copies_match_all_pairs(spark):
    # Made-up texts: a base, copies with more and more words changed, and one unlike the rest.
    base = [f"w{i}" for i in range(120)]
    texts = {0: base}
    for k in range(1, 40):
        texts[k] = [f"new{k}" if (i * 7 + k) % 120 < k // 6 else w for i, w in enumerate(base)]
    texts[40], texts[41], texts[42] = ["other", *(f"v{i}" for i in range(50))], ["short"], ["short"]
    sets = {k: {tuple(t[i : i + 5]) for i in range(max(1, len(t) - 4))} for k, t in texts.items()}
    root = {k: k for k in texts}
    for _ in texts:
        for a, b in combinations(texts, 2):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    found = near_copy_classes(spark.createDataFrame([(k, " ".join(t)) for k, t in texts.items()], "doc_id long, text string"))
    assert {r.doc_id: r.class_id for r in found.collect()} == root


@pytest.mark.parametrize("block_texts", [2048, 16])
def test_every_link_of_a_large_group_counts(spark, monkeypatch, block_texts):
    monkeypatch.setattr(near_copies, "BLOCK_TEXTS", block_texts)
    # Made-up texts that differ in the last word only, so that all are alike.
    docs = [(k, " ".join(f"w{i}" for i in range(100)) + f" end{k}") for k in range(60)]
    found = near_copy_classes(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert len(found) == 60 and {(r.class_id, r.n_links) for r in found} == {(0, 59)}


def test_near_copies_of_odd_rows(odd_docs, no_docs):
    classes = sorted((r.doc_id or 0, r.class_id or 0) for r in near_copy_classes(odd_docs).collect())
    assert classes == [(0, 0), (1, 1), (2, 1), (2, 1), (3, 3), (4, 3), (5, 5), (6, 6), (7, 7)]
    assert near_copy_classes(no_docs).count() == 0


@pytest.mark.parametrize("words", [1, 8, 1 << 19])
def test_marks_miss_no_partner(spark, monkeypatch, words):
    monkeypatch.setattr(tables, "FILTER_WORDS", words)
    rows = spark.range(2_000).select(F.when(F.col("id") > 0, F.col("id")).alias("id"))
    keys = rows.where("id is null or id % 50 = 0")
    marked = {r.id: r.wanted for r in tables.mark_wanted(rows, keys, "id").collect()}
    assert len(marked) == 2_000 and all(marked[i] for i in (None, *range(50, 2_000, 50)))
    if words > 8:
        assert sum(marked.values()) < 50
    assert not any(r.wanted for r in tables.mark_wanted(rows, keys.limit(0), "id").collect())


def test_bands_reach_the_recall():
    bands, rows = choose_bands(0.8, 0.999, 96)
    assert bands * rows <= 96 and 1 - (1 - 0.8**rows) ** bands >= 0.999
    with pytest.raises(ValueError):
        choose_bands(0.1, 0.999, 2)


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 120)]
    found = components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.root for r in found} == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 120)}


def test_recurring_templates_go_and_other_lines_stay(spark, odd_docs, no_docs):
    docs = [(i, f"own line number {'abcdefghijkl'[i]} of this text\nPage {i} was printed on day {i * 7}\nshort") for i in range(12)]
    docs.append((12, "only this text has these words"))
    found = {r.doc_id: r for r in drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"), min_docs=10).collect()}
    assert all("Page" not in r.text and r.text.endswith("short") for r in found.values() if r.doc_id < 12)
    assert found[12].text == "only this text has these words" and found[12].n_dropped == 0
    rows = drop_repeated_lines(odd_docs).collect()
    key = lambda r: (r[0] or 0, r[1] or "")
    assert sorted(((r.doc_id, r.text) for r in rows), key=key) == sorted(((r.doc_id, r.text) for r in odd_docs.collect()), key=key)
    assert drop_repeated_lines(no_docs).count() == 0


def test_long_short_and_unspaced_lines_go_too(spark):
    # Made-up lines; each document also has a line of its own.
    long = " ".join(f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60))
    chinese, tabs = "本网站的所有内容均受版权保护未经许可不得转载", "terms\tof\tuse\tand\tprivacy"
    docs = [(i, "\n".join([f"own{chr(97 + i % 26)}{chr(97 + i // 26)}", "All rights reserved.", *([long] if i < 2 else []), *([chinese, tabs] if i < 12 else [])])) for i in range(30)]
    found = drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in found} == {i: text.split("\n")[0] for i, text in docs}


def test_several_templates_with_the_same_first_words(spark):
    # Made-up lines: two templates, and ordinary lines that start like them.
    name = lambda i: "N" + chr(97 + i % 26) + chr(97 + i // 26)
    lines = [f"Read more about {name(i)} {'in our daily news' if i % 2 else 'on the sports page'}" for i in range(24)]
    plain = [f"Read more about {' '.join(name(i) + c for c in 'vwxyz')}" for i in range(40)]
    found = drop_repeated_lines(spark.createDataFrame(list(enumerate(lines + plain)), "doc_id long, text string")).collect()
    assert {r.doc_id for r in found if r.n_dropped} == set(range(24))
