"""Token counts through a digest cache.

Counts are kept by digest of the tokenizer and of the normalised text. A run looks its
documents up by digest, encodes one document for each digest that the cache lacks, and
appends those counts, so text that was ever counted is not encoded again.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postrade.llm.encoders import ENCODED_BYTES, TokenizerFile
from postrade.llm.stages import stored
from postrade.llm.words import slices

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens long"


def normalised(text: Column, tokenizer: TokenizerFile) -> Column:
    """Text in a form that has the same tokens: null is empty, and where the tokenizer
    drops white space, each run of it is one space."""
    text = F.coalesce(text, F.lit(""))
    if tokenizer.drops_spaces:
        text = F.trim(F.regexp_replace(text, r"[ \t\n\x0B\f\r]+", " "))
    return text


def count_tokens(
    docs: DataFrame, tokenizer: TokenizerFile, cache_path: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``id_column``, ``n_bytes`` and ``n_tokens`` of every row, in no order.

    ``cache_path`` is a Parquet folder that grows with each run and may not exist yet.
    Null text counts as empty. Rows with equal ids must hold equal text or differ in
    nothing that matters: each row is looked up by its own text. An empty table gives an
    empty result.
    """
    spark, version = docs.sparkSession, tokenizer.version
    text = F.col(text_column)
    rows = docs.select(F.col(id_column).alias("id"), text.alias("text"))
    keyed = stored(
        rows.select(
            "id",
            F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
            F.unhex(F.sha2(normalised(F.col("text"), tokenizer), 256)).alias("digest"),
        ),
        "text-digests",
    )
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache_path)
    cache = spark.read.schema(CACHE_SCHEMA).parquet(cache_path).where(F.col("tokenizer") == version)

    # One row stands for all copies of a missing text. Its id finds the text again; a
    # null or repeated id may bring other texts along, which are counted under their own
    # digest and merged below.
    missing = keyed.groupBy("digest").agg(F.min("id").alias("id")).join(cache, "digest", "left_anti")
    wanted = missing.select(F.col("id").alias("wanted")).distinct()
    texts = rows.join(wanted.hint("shuffle_hash"), F.col("id").eqNullSafe(F.col("wanted")), "left_semi").select("text")

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer.encoder()
        for batch in slices(batches, max_bytes=ENCODED_BYTES):
            counts = encoder.counts(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("digest"), pa.array(counts, pa.int64())], ["digest", "n_tokens"])

    counted = texts.select(
        F.unhex(F.sha2(normalised(F.col("text"), tokenizer), 256)).alias("digest"), "text"
    ).mapInArrow(encoded, "digest binary, n_tokens long")
    counted.select(F.lit(version).alias("tokenizer"), "digest", "n_tokens").write.mode("append").parquet(cache_path)

    grown = spark.read.schema(CACHE_SCHEMA).parquet(cache_path).where(F.col("tokenizer") == version)
    counts = grown.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    return keyed.join(counts, "digest").select(F.col("id").alias(id_column), "n_bytes", "n_tokens")
