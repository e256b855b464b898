"""Drop lines whose template recurs across documents.

Lines are sorted into a tree of fixed depth: by their number of words, then by
their first words, where words with digits count as the same.  The lines of a
leaf are split by their most frequent words until the lines of a part share
enough of them.  These words, with variable fields between them, are the part's
template; a line that fits none stands for itself.  Templates found in enough
documents are boilerplate, and their lines go: few documents are enough for a
long line, as short ones also recur by chance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.tables import mark_wanted, read_texts, stored

#: Documents that a line of SHORT to LONG words must stand in; shorter ones need more, longer ones fewer.
MIN_DOCS, SHORT, LONG = 10, 4, 10
#: How many first words lead to a leaf.
DEPTH = 3
#: A word is fixed if so many lines of its part have it; a template needs so many fixed words.
FIXED_SHARE, FIXED_WORDS = 0.6, 0.6
FIELD = "*"
BLANKS = r"[\t\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
#: Thai, Lao, Burmese, Khmer, Japanese and Chinese are written without spaces.
UNSPACED = r"[\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}]"


def _key() -> F.Column:
    """Tells rows apart by id and text; repeated rows share it, and so their result."""
    return F.struct(F.xxhash64("id", "text").alias("a"), F.hash("text", "id").alias("b")).alias("key")


def masked(text: F.Column) -> F.Column:
    """Every word with a digit in it becomes a field."""
    return F.when(text.rlike("[0-9]"), F.regexp_replace(text, "[^ 0-9]*+[0-9][^ ]*+", FIELD)).otherwise(text)


def spaced(line: F.Column) -> F.Column:
    """The line with spaces for all blanks, and around each character of a script without spaces."""
    apart = F.regexp_replace(F.regexp_replace(line, UNSPACED, " $0 "), BLANKS, " ")
    # plain replacements are much faster, and most lines are ASCII
    line = F.when(F.octet_length(line) > F.char_length(line), apart).otherwise(line)
    for blank in "\t\x0b\f\r":
        line = F.replace(line, F.lit(blank), F.lit(" "))
    return line


def docs_needed(n_words: F.Column, min_docs: int) -> F.Column:
    """In how many documents a line of so many words must stand to be boilerplate: two at least."""
    share = F.when(n_words < SHORT, SHORT / n_words).when(n_words > LONG, LONG / n_words).otherwise(1.0)
    return F.greatest(F.lit(2), F.ceil(min_docs * share))


def tree_lines(docs: DataFrame) -> DataFrame:
    """(key, at, line, n_words, leaf) of every line with words, from (id, text)."""
    lines = docs.select(_key(), F.posexplode(F.split("text", "\n")).alias("at", "line")).where(F.col("line").rlike(f"[^{BLANKS[1:]}"))
    lines = lines.withColumn("line", F.trim(spaced(F.col("line"))))
    lines = lines.withColumn("line", F.when(F.contains("line", F.lit("  ")), F.regexp_replace("line", " {2,}", " ")).otherwise(F.col("line")))
    n_words = F.octet_length("line") - F.octet_length(F.replace("line", F.lit(" "))) + 1
    leaf = F.xxhash64("n_words", masked(F.substring_index("line", " ", DEPTH)))
    return lines.withColumn("n_words", n_words).select("key", "at", "line", "n_words", leaf.alias("leaf"))


def split_leaf(lines: list[str], counts: list[int], needed: int) -> list[int]:
    """For each different line of a leaf, the first line with the same template; a line without one names itself."""
    names = list(range(len(lines)))
    if len(lines) == 1:
        return names
    table = [line.split(" ") for line in lines]
    n_places = len(table[0])
    known_words: dict[tuple[int, str], int] = {}
    codes = np.array([[known_words.setdefault(pair, len(known_words)) for pair in enumerate(words)] for words in table])
    weights = np.array(counts)
    parts = [np.arange(len(lines))]
    while parts:
        part = parts.pop()
        own, weight = codes[part], weights[part]
        total = weight.sum()
        if len(part) < 2 or total < needed:
            continue
        known, at = np.unique(own, return_inverse=True)
        held = np.bincount(at.ravel(), np.repeat(weight, n_places))
        shares = held[at.reshape(own.shape)]  # how many lines have the word of this line at this place
        fixed = shares.max(axis=0) >= FIXED_SHARE * total
        if fixed.sum() >= FIXED_WORDS * n_places:
            fits = (shares[:, fixed] >= FIXED_SHARE * total).all(axis=1)
            if fits.any():
                for i in part[fits]:
                    names[i] = int(part[fits][0])
                parts.append(part[~fits])
                continue
        # words that all lines have can't tell them apart
        best = np.where(shares < total, shares, 0).max(axis=0)
        place = int(best.argmax())
        if best[place] < needed:
            continue
        frequent = shares[:, place] >= needed
        parts.append(part[~frequent])
        parts += [part[frequent & (own[:, place] == word)] for word in np.unique(own[frequent, place])]
    return names


def line_templates(forms: DataFrame) -> DataFrame:
    """(form, name) from the different lines (leaf, needed, form, line, n): lines with the same template share a name."""

    def name(batches):
        held: dict[str, list] = {c: [] for c in ("leaf", "needed", "form", "line", "n")}

        def named(stop: int) -> pa.RecordBatch:
            """The names of the first rows, which are whole leaves."""
            leaves = np.array(held["leaf"][:stop])
            starts = np.flatnonzero(np.append(True, leaves[1:] != leaves[:-1])).tolist()
            found = []
            for a, b in zip(starts, [*starts[1:], stop]):
                found += [held["form"][a + i] for i in split_leaf(held["line"][a:b], held["n"][a:b], held["needed"][a])]
            out = pa.RecordBatch.from_arrays([pa.array(held["form"][:stop], pa.int64()), pa.array(found, pa.int64())], ["form", "name"])
            for column in held.values():
                del column[:stop]
            return out

        for batch in batches:
            for c, column in held.items():
                column += batch.column(c).to_pylist()
            if held["leaf"] and (stop := held["leaf"].index(held["leaf"][-1])):
                yield named(stop)
        if held["leaf"]:
            yield named(len(held["leaf"]))

    return forms.repartition("leaf").sortWithinPartitions("leaf", "form").select("leaf", "needed", "form", "line", "n").mapInArrow(name, "form long, name long")


def drop_repeated_lines(docs: DataFrame, min_docs: int = MIN_DOCS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, text, n_lines, n_dropped) for every row: the text without its recurring lines.

    Texts without such lines stay as they are.  A null text stays null and has
    no lines; a null id stays null; repeated rows count as one document and
    get the same result; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    lines = tree_lines(rows)
    # A leaf with fewer lines than documents needed can't have a template in so many.
    needed = docs_needed(F.col("n_words"), min_docs)
    leaves = stored(lines.groupBy("leaf", "n_words").count().where(F.col("count") >= needed).select("leaf", needed.alias("needed")), "line-leaves")
    lines = mark_wanted(lines, leaves, "leaf").where("wanted").join(leaves, "leaf").select("key", "at", "leaf", "needed", masked(F.col("line")).alias("line"))
    lines = stored(lines.withColumn("form", F.xxhash64("leaf", "line")), "line-candidates")
    forms = lines.groupBy("leaf", "needed", "form").agg(F.first("line").alias("line"), F.count("*").alias("n"))
    named = lines.select("key", "at", "form", "needed").join(line_templates(forms), "form")
    named = stored(named.select("name", "needed", "key", "at"), "named-lines")
    recurring = named.select("name", "needed", "key").distinct().groupBy("name", "needed").count().where("count >= needed").select("name")
    dropped = stored(named.join(recurring, "name").groupBy("key").agg(F.collect_set("at").alias("dropped")), "line-drops")
    every = F.split("text", "\n")
    kept = F.array_join(F.filter(every, lambda line, i: ~F.array_contains("dropped", i)), "\n")
    # texts that surely keep all their lines need not meet the dropped ones
    marked = mark_wanted(rows.withColumn("key", _key()), dropped, "key")
    whole = marked.where("not wanted").select("id", "text", F.lit(None).cast("array<int>").alias("dropped"))
    return (
        marked.where("wanted")
        .join(dropped, "key", "left")
        .select("id", "text", "dropped")
        .union(whole)
        .select(
            F.col("id").alias(id_col),
            F.when(F.col("dropped").isNull(), F.col("text")).otherwise(kept).alias("text"),
            F.coalesce(F.size(every), F.lit(0)).alias("n_lines"),
            F.coalesce(F.size("dropped"), F.lit(0)).alias("n_dropped"),
        )
    )


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that recur across documents."""
    return drop_repeated_lines(read_texts(spark, data_dir))
