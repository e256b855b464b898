"""Find licence phrases and notices in texts by diagonal voting.

Every run of K words of a text is joined to the places where it stands in the
licence templates.  A match votes for its diagonal: its place in the text less
its place in the template.  A phrase that stands there word for word fills its
diagonal; a notice with words added or missing leaves its votes on diagonals
side by side, which are merged.  A span counts if enough of the template is in
it, in the template's order.  Matches compare the words themselves, so a shared hash can't add votes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.tables import read_texts

K = 2
#: Phrases that must stand word for word.
PHRASES = {
    "gpl": "gnu general public license",
    "apache": "apache license",
    "cc-by": "cc by",
    "mit": "mit license",
}
#: The opening words of licence notices, of which COVERED must be found.
NOTICES = {
    "agpl": "gnu affero general public license",
    "apache-2.0": "licensed under the apache license version 2 0",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "cc-by-nc": "licensed under cc by nc",
    "cc-by-sa": "licensed under cc by sa",
    "cc0": "cc0 1 0 universal public domain dedication",
    "gpl-notice": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license",
    "isc": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
    "lgpl": "gnu lesser general public license",
    "mit-notice": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
    "mpl": "mozilla public license",
    "reserved": "all rights reserved",
}
COVERED = 0.8
#: How many words may be added or missing between merged diagonals.
SLACK = 3


def word_runs(docs: DataFrame) -> DataFrame:
    """(row, id, n_words, at, run) from (id, text): every K words in a row, as a struct.

    Words are runs of digits, ASCII letters and all characters beyond ASCII, in
    lower case.  Lower-casing letters beyond ASCII too doesn't change where
    words begin and end.  The last runs are short, with nulls, and match
    nothing; a text without words has one row with a null run."""
    parts = docs.select(F.monotonically_increasing_id().alias("row"), "id", F.split(F.lower("text"), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+").alias("parts"))
    # only the first and the last part can be empty
    first, last = F.when(F.col("parts")[0] == "", 1).otherwise(0), F.when(F.element_at("parts", -1) == "", 1).otherwise(0)
    words = parts.select("row", "id", F.slice("parts", first + 1, F.greatest(F.size("parts") - first - last, F.lit(0))).alias("words"))
    shifted = [F.slice("words", i + 1, F.size("words")).alias(f"w{i}") for i in range(K)]
    return words.select("row", "id", F.size("words").cast("long").alias("n_words"), F.posexplode_outer(F.arrays_zip(*shifted)).alias("at", "run"))


def template_runs(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """(hash, words, place, label, exact, n_runs) for every run of the templates; a few hundred rows."""
    rows = []
    for exact, templates in ((True, phrases), (False, notices)):
        for label, text in templates.items():
            words = text.split()
            runs = [words[i : i + K] for i in range(len(words) - K + 1)]
            rows += [(run, place, label, exact, len(runs)) for place, run in enumerate(runs)]
    return spark.createDataFrame(rows, "words array<string>, place int, label string, exact boolean, n_runs int").withColumn("hash", F.xxhash64(*[F.col("words")[i] for i in range(K)]))


def covered_places(parts: F.Column) -> F.Column:
    """How many places of a template the parts of a span cover in rising order.

    ``parts`` is an array of (start, last, votes), one for each diagonal.  In
    text order, a part adds the places beyond those reached, takes over if it
    covers more alone, or is passed over: words said twice count once."""

    def add(seen: F.Column, part: F.Column) -> F.Column:
        joined = seen["n"] + F.least(part["votes"], part["last"] - seen["last"])
        extends = (part["last"] > seen["last"]) & (joined >= part["votes"])
        taken = extends | (part["votes"] > seen["n"])
        n = F.when(extends, joined).when(taken, part["votes"]).otherwise(seen["n"])
        return F.struct(F.when(taken, part["last"]).otherwise(seen["last"]).alias("last"), n.alias("n"))

    none = F.struct(F.lit(-1).cast("long").alias("last"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(F.array_sort(parts), none, add, lambda seen: seen["n"])


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for every row of ``docs``: id, n_words, n_base, first_word,
    last_word, base_labels, labels, score.

    ``n_base`` counts all places of the phrases, and first_word and last_word
    are the smallest and largest word number where one starts, or null.  The
    label lists are distinct, sorted and comma-joined.  ``score`` is the
    largest share of a template that was found.  A null or empty text has no
    words, no labels and score 0; a null id stays null; repeated rows are
    scanned row by row.
    """
    runs = word_runs(docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")))
    templates = F.broadcast(template_runs(docs.sparkSession, phrases, notices))
    own = [F.col(f"run.w{i}") for i in range(K)]
    same = F.xxhash64(*own) == F.col("hash")
    for i, word in enumerate(own):
        same &= word == F.col("words")[i]
    matches = runs.join(templates, same, "left")
    votes = matches.groupBy("row", "id", "n_words", "label", "exact", "n_runs", (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.count("place").alias("votes"), F.min("at").alias("start"), F.max("at").alias("end"), F.max("place").cast("long").alias("last")
    )
    # Neighbouring diagonals of a notice form one span; each diagonal of a phrase is its own.
    order = Window.partitionBy("row", "label").orderBy("start", "diagonal")
    apart = F.col("exact") | (F.abs(F.col("diagonal") - F.lag("diagonal").over(order)) > SLACK) | (F.col("start") - F.lag("end").over(order) > SLACK + K)
    spans = (
        votes.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("span", F.sum("apart").over(order))
        .groupBy("row", "id", "n_words", "label", "exact", "n_runs", "span")
        .agg(F.collect_list(F.struct("start", "last", "votes")).alias("parts"), F.min("start").alias("start"))
        .withColumn("share", covered_places(F.col("parts")) / F.coalesce("n_runs", F.lit(1)))
    )
    base = F.col("exact") & (F.col("share") == 1)
    found = base | (~F.col("exact") & (F.col("share") >= COVERED))
    labels = lambda which: F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")
    return (
        spans.groupBy("row", "id", "n_words")
        .agg(
            F.count_if(base).alias("n_base"),
            F.min(F.when(base, F.col("start").cast("long"))).alias("first_word"),
            F.max(F.when(base, F.col("start").cast("long"))).alias("last_word"),
            labels(base).alias("base_labels"),
            labels(found).alias("labels"),
            F.max("share").alias("score"),
        )
        .drop("row")
        .withColumnRenamed("id", id_col)
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return scan_licenses(read_texts(spark, data_dir))
