"""The corpus jobs over a folder of tables, each as a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postrade.llm.decontamination import find_benchmark_phrases
from postrade.llm.encoders import TokenizerFile
from postrade.llm.language_id import fit_languages, identify_language
from postrade.llm.mixing import mix_sources
from postrade.llm.near_duplicates import near_duplicates
from postrade.llm.nearest import nearest_neighbours
from postrade.llm.page_text import extract_main_text
from postrade.llm.quality_rules import fit_quality_rules, judge_quality
from postrade.llm.repeated_passages import remove_repeated_passages
from postrade.llm.secret_scan import find_secrets
from postrade.llm.token_counts import count_tokens
from postrade.llm.token_files import read_token_files, write_token_files
from postrade.session import fresh_folder

CONTEXT_TOKENS = 2048
END_OF_TEXT = 2
WORD = r"[^\x20\x09-\x0D]+"
# Documents with fewer words, or a larger share of repeated ones, are dropped unread.
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def word_tokenizer() -> TokenizerFile:
    return TokenizerFile.read(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document and whether they exceed a 2048-token context. The count
    cache is one of this run's own; pass a lasting one to ``count_tokens`` to share it."""
    counts = count_tokens(_table(spark, folder, "documents"), word_tokenizer(), fresh_folder(spark, "token-count-cache"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return extract_main_text(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def token_files_of(spark: SparkSession, docs: DataFrame, tokenizer: TokenizerFile, end_id: int) -> DataFrame:
    """Write documents as token files, read the files back and describe each document."""
    manifest = write_token_files(docs, tokenizer, fresh_folder(spark, "corpus-tokens"), end_id)
    return read_token_files(manifest).select(
        "doc_id",
        "start",
        (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.crc32("tokens").alias("ids_crc32"),
    )


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Token files of all documents, checked by reading them back."""
    return token_files_of(spark, _table(spark, folder, "documents"), word_tokenizer(), END_OF_TEXT)


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = _table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), 10)


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets per document: counts of the known forms, a digest of their spans, and all
    spans as ``kind:start:end``."""
    found = find_secrets(_table(spark, folder, "documents"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, ("assign", "access", "hex")),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "entropy")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of earlier ones."""
    return remove_repeated_passages(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents and the one of each that is kept."""
    return near_duplicates(_table(spark, folder, "documents")).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from those outside a held-out quarter."""
    docs = _table(spark, folder, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model = fit_languages(docs.where("NOT held_out"))
    return identify_language(docs.select("doc_id", "held_out", "text"), model).select(
        "doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"), "lang_ambiguous"
    )


def cycling_weights(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Weights 1, 2, 3, 1, 2, 3 ... for the sources in order of name, null last."""
    ordered = sorted(sizes, key=lambda s: (s is None, s or ""))
    return {s: 1.0 + i % 3 for i, s in enumerate(ordered)}


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix with cycling source weights takes."""
    docs = _table(spark, folder, "documents").select(
        "doc_id",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.array("source").alias("sources"),
    )
    chosen, targets = mix_sources(docs, cycling_weights)
    return chosen.join(F.broadcast(targets), F.col("sources")[0].eqNullSafe(F.col("source"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand in ten-word passages of benchmark items."""
    found = find_benchmark_phrases(
        _table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark")
    )
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether it is good enough to keep: not if it
    is short or mostly repeats itself, and not if a rule learnt from ``labels`` rejects it."""
    docs = _table(spark, folder, "documents")
    judged = judge_quality(docs.select("doc_id", "text"), fit_quality_rules(docs, _table(spark, folder, "labels")))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (
        judged.select("doc_id", *(f"statistics.{c}" for c in counts), "rejected_by")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & F.col("rejected_by").isNull())
    )
