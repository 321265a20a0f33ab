"""From raw documents to token files for training, as a chain of filtering stages.

Each stage takes (spark, docs, folder of tables) and returns the documents that go on;
the last one returns what was written for each document. ``run`` writes every stage's
result to the shared folder, so a lost executor repeats at most one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postrade.llm.decontamination import PHRASE_WORDS, find_benchmark_phrases
from postrade.llm.language_id import UNKNOWN, fit_languages, identify_language
from postrade.llm.mixing import MAX_COPIES, mix_sources
from postrade.llm.near_duplicates import near_duplicates
from postrade.llm.queries import END_OF_TEXT, WORD, token_files_of, word_tokenizer
from postrade.llm.stages import stored

# Sources are weighted by their size to this power, which lifts small ones.
SIZE_POWER = 0.7
# A word as benchmark phrases count it: ASCII letters and digits, or characters beyond ASCII.
BENCHMARK_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _kept(docs: DataFrame, operator: Callable[[DataFrame], DataFrame], condition: Column) -> DataFrame:
    """The documents whose row meets a condition on what an operator adds to them. Their own
    columns pass under other names, so that none is replaced."""
    names = {c: "text" if c == "text" else f"own_{i}" for i, c in enumerate(docs.columns)}
    found = operator(docs.select(*(F.col(f"`{c}`").alias(own) for c, own in names.items())))
    return found.where(condition).select(*(F.col(own).alias(c) for c, own in names.items()))


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a recognisable language: those without text or letters.

    The labels that the documents carry teach the model; a document between two languages
    is flagged by the operator but stays. Without any label there is nothing to learn
    from, and every text with a letter stays.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return _kept(docs, lambda rows: identify_language(rows, model), F.col("lang_pred") != UNKNOWN)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of every group of near duplicates keep one row, that with the smallest id.

    Rows are told apart by a number of their own, since ids may be missing or repeated.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(docs.columns).alias("doc")), "numbered-documents")
    groups = near_duplicates(rows.select(F.col("row").alias("doc_id"), "doc.text")).select(F.col("doc_id").alias("row"), "component_id")
    ids = rows.select("row", F.col("doc.doc_id").alias("doc_id"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    kept = groups.join(ids, "row").groupBy("component_id").agg(first.alias("first")).select("first.row")
    return rows.join(kept, "row", "left_semi").select("doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item, since the text around such
    a passage often gives its answer away. Items shorter than a passage, such as a name or
    a yes, also stand in clean documents and drop none."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    long = items.where(F.regexp_count("text", F.lit(BENCHMARK_WORD)) >= PHRASE_WORDS)
    return _kept(docs, lambda rows: find_benchmark_phrases(rows, long), F.size("spans") == 0)


def balance_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of small sources, up to three times, so that large sources weigh
    less; every document stays at least once."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    # The whole row goes along, since ids may be missing or repeated.
    sized = docs.select("doc_id", size.alias("size"), F.array("source").alias("sources"), F.struct(docs.columns).alias("doc"))

    def weights(sizes: dict) -> dict:
        return {s: max(n, 1) ** SIZE_POWER for s, n in sizes.items()}

    def total(sizes: dict) -> float:
        """Enough for the source with the least weight for its size to be taken whole."""
        shares = weights(sizes)
        return sum(shares.values()) * max((n / shares[s] for s, n in sizes.items()), default=0)

    chosen, _ = mix_sources(sized, weights, total, MAX_COPIES)
    copies = F.sequence(F.lit(1), F.greatest("copies", F.lit(1)))
    return chosen.select("doc", F.explode(copies)).select("doc.*")


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the corpus as token files and return where each document starts."""
    return token_files_of(spark, docs, word_tokenizer(), END_OF_TEXT)


STAGES = [
    ("language", keep_known_languages),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark", drop_benchmark_leaks),
    ("mix", balance_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name}")
    return docs
