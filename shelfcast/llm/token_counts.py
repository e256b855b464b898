"""Count the tokens of whole texts, for budgets and context limits."""

from __future__ import annotations

import os
from functools import cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.pieces import PieceEncoder, by_bytes
from shelfcast.llm.tables import read_texts

BATCH_BYTES = 16 << 20


@cache
def piece_counter(path: str) -> PieceEncoder:
    """Counts tokens by a byte-level BPE file of the tokenizers library; one for each Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)

    return PieceEncoder(lambda pieces: list(map(len, tokenizer.encode_batch_fast(pieces, add_special_tokens=False))))


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_tokens, over_limit) for every row.

    Texts are counted as the tokenizers library counts them, with no special
    tokens added.  Only the counts leave the Arrow function.  Batches are cut
    by bytes and texts at safe spaces.  A null or empty text has 0 tokens; a
    null id stays null; repeated rows are counted row by row; other columns
    are ignored.
    """

    def counts(batches):
        encoder = piece_counter(tokenizer_path)
        for batch in by_bytes(batches, "text", BATCH_BYTES):
            text = batch.column("text")
            n = encoder.lengths(text)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pc.cast(pc.binary_length(text), pa.int64()), pa.array(n), pa.array(n > limit)], ["id", "n_bytes", "n_tokens", "over_limit"])

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(counts, f"id {kind}, n_bytes bigint, n_tokens bigint, over_limit boolean").withColumnRenamed("id", id_col)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, and which exceed a context of 1,024 tokens."""
    return count_tokens(read_texts(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 1024)
