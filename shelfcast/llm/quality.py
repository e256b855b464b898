"""Quality rules for documents: simple counts, and how far a text's characters
and common words lie from ordinary text of its language.

References are averages over all documents with enough words, one for each
language in ``COMMON_WORDS``; a document belongs to the language whose common
words it uses most.  The distance is the Jensen-Shannon distance (base 2, 0 to
1) between a document's histogram and the nearest reference.  Documents in other
languages are compared by their shares of digits and symbols only, as letters
and sentence marks differ between scripts.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.tables import read_table

#: The most common function words of each language.
COMMON_WORDS = {
    "en": "the of and to in is that for it as was with be by on are this from or an".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als".split(),
    "fr": "de la le et les des en un du une que est pour qui dans par sur au pas il".split(),
    "es": "de la que el en y a los se del las un por con no una su para es al".split(),
}
MIN_WORDS = 50
#: Shorter texts have too few words or characters for a fair histogram.
GUARD_WORDS, GUARD_CHARS = 100, 500
#: The share of common words from which a text counts as one in a known language.
KNOWN_SHARE = 0.15
#: Bounds for the distance of the characters, and for the mean of both distances.
MAX_CHAR_DISTANCE, MAX_MEAN_DISTANCE = 0.25, 0.24
#: The bound for digits and symbols in other languages.
MAX_SYMBOL_DISTANCE = 0.15

WORDS = sorted({w for words in COMMON_WORDS.values() for w in words})
_PLACE = {w.encode(): i for i, w in enumerate(WORDS)}
_LANGUAGES = np.array([[w in words for w in WORDS] for words in COMMON_WORDS.values()], float)
_SYMBOLS = b"#*$%&|<>"
#: Classes of bytes: lower case, upper case, digits, white space, sentence marks, other ASCII, letters beyond ASCII.
_CLASSES = np.zeros((256, 7))
for _byte in range(0xF8):
    _char = chr(_byte)
    if _byte < 0x80:
        _CLASSES[_byte, 0 if _char.islower() else 1 if _char.isupper() else 2 if _char.isdigit() else 3 if _char.isspace() else 4 if _char in ".,;:'\"-()?!" else 5] = 1
    elif _byte >= 0xC0:
        _CLASSES[_byte, 6] = 1  # the first byte of a character
_TEXT = np.array([True, True, False, True, True, False, True])
#: Lower-cases ASCII and turns its punctuation into spaces.
_PLAIN = bytes(b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))


def histograms(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Counts of character classes, and of the common words with all others last."""
    chars = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _CLASSES
    counts = Counter(text.translate(_PLAIN).split())
    words = np.zeros(len(WORDS) + 1)
    for word, place in _PLACE.items():
        words[place] = counts.get(word, 0)
    words[-1] = counts.total() - words.sum()
    return chars, words


def language(words: np.ndarray) -> int | None:
    """The number of the language whose common words are most frequent, or None if all are too rare."""
    counts = _LANGUAGES @ words[:-1]
    return int(counts.argmax()) if counts.max() >= KNOWN_SHARE * max(words.sum(), 1) else None


def any_script(chars: np.ndarray) -> np.ndarray:
    """The character histogram with letters of all scripts, blanks and sentence marks as one class."""
    return np.append(chars[_TEXT].sum(), chars[~_TEXT])


def distance(p: np.ndarray, q: np.ndarray) -> float:
    """Jensen-Shannon distance of two histograms; 1 if either is empty."""
    if not p.sum() or not q.sum():
        return 1.0
    p, q = p / p.sum(), q / q.sum()
    m = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = np.where(p > 0, p * np.log2(p / m), 0) + np.where(q > 0, q * np.log2(q / m), 0)
    return float(np.sqrt(max(0.0, parts.sum() / 2)))


def text_counts(text: bytes) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words; bytes split at ASCII white space only."""
    words = text.split()
    joined = b"".join(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    repeated = 0
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) < len(windows):
        counts, reached = Counter(windows), 0
        for i, window in enumerate(windows):
            if counts[window] > 1:
                repeated += i + 3 - max(i, reached)
                reached = i + 3
    n_chars = len(joined.decode(errors="replace"))
    return len(words), n_chars, len(text) - len(text.translate(None, _SYMBOLS)), len(lines) - len(set(lines)), repeated


def fit_references(docs: DataFrame, text_col: str = "text") -> list[list[list[float]]]:
    """For each language the mean character and word histogram of all texts of
    ``GUARD_WORDS`` words or more in it; zeros for a language without any.  Only
    these few sums leave the executors."""
    size = _CLASSES.shape[1]

    def sums(batches):
        total = np.zeros((len(COMMON_WORDS), 1 + size + len(WORDS) + 1))
        for batch in batches:
            for text in batch["text"]:
                chars, words = histograms(text.encode())
                if words.sum() >= GUARD_WORDS and (own := language(words)) is not None:
                    total[own] += np.concatenate([[1], chars / chars.sum(), words / words.sum()])
        yield pd.DataFrame({"language": range(len(total)), "sums": list(total)})

    found = np.zeros((len(COMMON_WORDS), 1 + size + len(WORDS) + 1))
    width = found.shape[1]
    rows = docs.where(F.col(text_col).isNotNull()).select(F.col(text_col).alias("text")).mapInPandas(sums, "language int, sums array<double>")
    for row in rows.groupBy("language").agg(F.array(*[F.sum(F.col("sums")[i]) for i in range(width)]).alias("sums")).collect():
        found[row["language"]] = row["sums"]
    means = found[:, 1:] / np.maximum(found[:, :1], 1)
    return [[m[:size].tolist(), m[size:].tolist()] for m in means]


def quality_rules(text: F.Column, references: list[list[list[float]]]) -> F.Column:
    """A struct of the counts, the two distances and the verdict for a text column.

    ``base_failed``: under 50 words, or over half of them in repeated 3-word
    windows.  ``kept``: not base_failed, and neither the distance of the
    characters nor the mean of both distances beyond its bound.  A distance is
    null, and doesn't count, if the text is too short for it; that of the words
    also if the text is in none of the known languages.  Without any reference
    no distance counts.  A null text counts as one without words.
    """
    kind = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, char_distance double, word_distance double, base_failed boolean, kept boolean"
    places = [(np.array(c), np.array(w)) for c, w in references if sum(c)]

    @F.pandas_udf(kind)
    def judge(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            raw = (text or "").encode()
            counts = text_counts(raw)
            failed = counts[0] < MIN_WORDS or 100 * counts[4] > 50 * counts[0]
            chars, words = histograms(raw)
            known = language(words) is not None
            form = (lambda c: c) if known else any_script
            by_char = min(distance(form(chars), form(c)) for c, _ in places) if places and len(raw) >= GUARD_CHARS else None
            by_word = min(distance(words, w) for _, w in places) if places and known and words.sum() >= GUARD_WORDS else None
            far = (by_char or 0) > (MAX_CHAR_DISTANCE if known else MAX_SYMBOL_DISTANCE) or None not in (by_char, by_word) and (by_char + by_word) / 2 > MAX_MEAN_DISTANCE
            kept = not failed and not far
            rows.append((*counts, by_char, by_word, failed, kept))
        return pd.DataFrame(rows, columns=[part.split()[0] for part in kind.split(", ")])

    return judge(text)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every document, against references from all of them."""
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", quality_rules(F.col("text"), fit_references(docs)).alias("q")).select("doc_id", "q.*")
