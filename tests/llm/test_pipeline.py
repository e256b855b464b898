import random

import pytest

from corpus_pipeline import STAGES, keep_one_of_copies, keep_one_of_near_copies


@pytest.fixture(scope="module")
def documents(spark):
    # Made-up prose; the credential is made up too.
    words = "the story of a house in the woods that was old and full of rooms for those who came by with lamp light at night".split()
    text = lambda k: " ".join(random.Random(k).choices(words, k=160)) + "."
    rows = [(i, text(i)) for i in range(8)] + [(20, text(3)), (21, text(4) + " extra"), (22, "too short"), (23, text(23) + " password=abcdefghijkl99"), (24, None)]
    return spark.createDataFrame([(i, t, "en", "src", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")


def test_each_stage_keeps_what_it_should(spark, documents):
    docs, left = documents, []
    for name, stage in STAGES[:-1]:
        docs = stage(spark, docs, "").persist()
        assert docs.columns and set(docs.columns) == set(documents.columns)
        left.append({r.doc_id for r in docs.collect()})
    clean = {0, 1, 2, 3, 4, 5, 6, 7}
    assert left == [clean | {20, 21, 23}, clean - {3} | {20, 21, 23}, clean - {3} | {20, 23}, clean - {3} | {20, 23}]
    texts = {r.doc_id: r for r in docs.collect()}
    assert texts[23].text.endswith("password=[SECRET]") and texts[23].n_chars == len(texts[23].text)
    assert texts[0].text == documents.where("doc_id = 0").first().text
    packed = STAGES[-1][1](spark, docs, "")
    assert {r.doc_id for r in packed.collect()} == left[-1]


@pytest.mark.parametrize("stage", [keep_one_of_copies, keep_one_of_near_copies])
def test_rows_with_null_or_repeated_ids_stay(spark, stage):
    # Made-up texts: four different ones, and two copies of which one has no id.
    rows = [(None, "first text"), (None, "second text"), (1, "third text"), (1, "fourth text"), (None, "a copy"), (2, "a copy")]
    found = stage(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, found.collect()), key=str) == sorted([*rows[:4], rows[5]], key=str)
