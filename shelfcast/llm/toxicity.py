"""Find toxic passages in texts and score each text by them.

Every word has a weight: its log-odds in toxic against other labelled texts,
with the word's frequency in all texts as a Dirichlet prior.  Words that say
little weigh nothing, and each word costs a little, so that ordinary text sums
to less than 0.  A linear scan then finds all passages whose sum no longer or
shorter passage beats.  How high a sum ordinary text of the same length reaches
follows an extreme-value law; a text's evidence is what its passages have
beyond that, and a logistic curve turns it into a probability.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.tables import read_table, read_texts, stored

#: The prior counts for so many times the labelled words.
PRIOR = 0.05
#: Standard errors from 0 at which a word's log-odds count, and what each word costs.
SIGNIFICANT, COST = 3.0, 0.25
#: Words not weighed themselves take the weight of their first letters.
STEM = 5
#: How many labelled texts to learn from; only their words can have weights.
MAX_LABELLED = 50_000
#: How many other words a task remembers the weight of.
MAX_REMEMBERED = 500_000

_PLAIN = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))


def words_of(text: str) -> list[str]:
    return text.lower().encode().translate(_PLAIN).decode().split()


class Weights(dict):
    """Word weights with the cost taken off; a word not seen yet is looked up by its stem."""

    def __init__(self, weights: dict[str, float]):
        super().__init__(weights)
        self.room = MAX_REMEMBERED

    def __missing__(self, word: str) -> float:
        weight = self.get(word[:STEM] + "*", -COST)
        if self.room:
            self.room -= 1
            self[word] = weight
        return weight


@dataclass
class ToxicityModel:
    weights: dict[str, float]
    #: Decay of the extreme-value law.
    decay: float
    #: Offset and slope of the logistic curve over the evidence.
    offset: float = -2.0
    slope: float = 1.0


def passages(weights: np.ndarray) -> list[tuple[int, int, float]]:
    """(start, end, sum) of all maximal-scoring runs, in one pass.

    Each is a run of positive sum that no run containing it or inside it
    beats, and none overlap (Ruzzo and Tompa's method).  Each run knows the
    nearest earlier one that starts at a lower total, so that no run between
    them is looked at again."""
    total = [0.0, *np.cumsum(weights).tolist()]
    runs: list[tuple[int, int, int]] = []
    for i in np.flatnonzero(weights > 0).tolist():
        start, end = i, i + 1
        lower = len(runs) - 1
        while True:
            while lower >= 0 and total[runs[lower][0]] >= total[start]:
                lower = runs[lower][2]
            if lower < 0 or total[runs[lower][1]] >= total[end]:
                break
            merged = lower
            start, _, lower = runs[merged]
            del runs[merged:]
        runs.append((start, end, lower))
    return [(a, b, total[b] - total[a]) for a, b, _ in runs]


def evidence(words: list[str], weights: Weights, decay: float) -> tuple[float, list[tuple[int, int, float]]]:
    """How far the passages are beyond chance, and those that are."""
    if not words:
        return 0.0, []
    chance = math.log(len(words))
    found = [p for p in passages(np.array([weights[w] for w in words])) if decay * p[2] > chance]
    return sum(decay * p[2] - chance for p in found), found


def count_words(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """(word, n, toxic, clean) over all texts, for words and, with a star, their stems.

    A word counts once for each text, and once for equal texts of a batch, so
    that repetition alone doesn't make it telling.
    ``docs`` has id and text; ``labelled`` has id and toxic, and is small."""

    def count(batches):
        for batch in batches:
            counts = {label: Counter() for label in (0, 1, -1)}
            for text, label in dict.fromkeys(zip(batch["text"], batch["toxic"])):
                counts[label].update(set(words_of(text)))
            every = counts[0] + counts[1] + counts[-1]
            yield pd.DataFrame({"word": list(every), "n": list(every.values()), "toxic": [counts[1][w] for w in every], "clean": [counts[0][w] for w in every]})

    rows = docs.join(F.broadcast(labelled), "id", "left").select("text", F.coalesce("toxic", F.lit(-1)).alias("toxic"))
    counted = rows.mapInPandas(count, "word string, n long, toxic long, clean long")
    stem = F.when(F.length("word") >= STEM, F.concat(F.substring("word", 1, STEM), F.lit("*")))
    keyed = counted.withColumn("word", F.explode(F.array_compact(F.array("word", stem))))
    return keyed.groupBy("word").agg(*[F.sum(c).alias(c) for c in ("n", "toxic", "clean")])


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Learn from up to MAX_LABELLED labelled texts, chosen by a hash of the id,
    with word frequencies from all texts.  Rows with a null id or label teach
    nothing; an id with several labels counts as toxic if any says so.  Without
    both labels no word has a weight, and every text gets the same score."""
    labelled = (
        labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1))
        .groupBy(F.col(id_col).alias("id"))
        .agg(F.max(F.col(label_col).cast("int")).alias("toxic"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(MAX_LABELLED)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    counts = stored(count_words(texts, labelled), "word-counts")
    whole = ~F.col("word").endswith("*")
    weighed = counts.where("toxic > 0 or clean > 0")
    # one row of totals, joined back by Spark
    totals = counts.where(whole).agg(*[F.sum(c).alias(f"all_{c}") for c in ("n", "toxic", "clean")])
    all_n, all_toxic, all_clean = (x or 0 for x in totals.first())
    if not all_toxic or not all_clean:
        return ToxicityModel({}, 1.0)
    prior = PRIOR * (all_toxic + all_clean)
    own = F.lit(prior / all_n) * F.col("n")
    odds = lambda c, total: F.log((F.col(c) + own) / (F.lit(total + prior) - F.col(c) - own))
    error = F.sqrt(1 / (F.col("toxic") + own) + 1 / (F.col("clean") + own))
    best = (
        weighed.select("word", (odds("toxic", all_toxic) - odds("clean", all_clean)).alias("odds"), error.alias("error"), ((F.col("clean") + own) / (all_clean + prior)).alias("share"))
        .where(F.abs("odds") > SIGNIFICANT * F.col("error"))
        .orderBy("word")
        .collect()
    )
    weights = {row["word"]: row["odds"] - COST for row in best}
    shares = np.array([row["share"] for row in best if not row["word"].endswith("*")])
    values = np.array([weights[row["word"]] for row in best if not row["word"].endswith("*")])
    model = ToxicityModel(weights, decay_of(shares, values))
    seen = texts.join(F.broadcast(labelled), "id").select("toxic", toxicity(F.col("text"), model)["evidence"].alias("evidence"))
    model.offset, model.slope = fit_curve(np.array(seen.limit(2 * MAX_LABELLED).collect(), float).reshape(-1, 2))
    return model


def decay_of(shares: np.ndarray, values: np.ndarray) -> float:
    """The x at which the mean of exp(x * weight) over ordinary words is 1."""
    rest = max(0.0, 1 - shares.sum())
    low, high = 1e-3, 10.0
    for _ in range(60):
        x = (low + high) / 2
        if (shares * np.exp(np.minimum(x * values, 500))).sum() + rest * math.exp(-x * COST) > 1:
            high = x
        else:
            low = x
    return low


def fit_curve(rows: np.ndarray) -> tuple[float, float]:
    """Logistic regression of the label on the evidence, by Newton's method with a small ridge."""
    x = np.column_stack([np.ones(len(rows)), np.log1p(rows[:, 1])])
    b = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ b))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + np.eye(2) * 1e-2, x.T @ (rows[:, 0] - p) - 1e-2 * b)
        b += step
        if abs(step).max() < 1e-6:
            break
    return float(b[0]), float(b[1])


def toxicity(text: F.Column, model: ToxicityModel) -> F.Column:
    """A struct for a text column: the score (0 to 1), the evidence, and the
    toxic passages as first word, end word and sum.  A null or empty text has
    no evidence."""

    @F.pandas_udf("score double, evidence double, passages array<struct<first_word: int, end_word: int, sum: double>>")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        weights = Weights(model.weights)
        for texts in batches:
            found = [evidence(words_of(text or ""), weights, model.decay) for text in texts]
            value = np.array([e for e, _ in found], float)
            yield pd.DataFrame({
                "score": 1 / (1 + np.exp(-model.offset - model.slope * np.log1p(value))),
                "evidence": value,
                "passages": [[{"first_word": a, "end_word": b, "sum": s} for a, b, s in p] for _, p in found],
            })

    return score(text)


def held_out(id_col: str = "doc_id") -> F.Column:
    """True for the quarter of ids kept for measuring: crc32 of the id as text is 2 modulo 4."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels outside the held-out quarter."""
    docs = read_texts(spark, data_dir)
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity(F.col("text"), model).alias("t"))
    return scored.select("doc_id", "held_out", "t.score", F.when(F.col("t.score") >= 0.3, 1).otherwise(0).alias("predicted"), F.size("t.passages").alias("n_passages"))
