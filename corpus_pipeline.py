"""From raw documents to token ids: the stages of the training corpus.

Each stage takes what its predecessor kept.  ``run`` writes every stage's
result as Parquet beside Spark's checkpoints and reads it back, so a stage that
fails can be repeated without those before it.  All stages but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from strata.llm import byte_bpe, decontamination, line_dedup, ngram_join, quality_rules
from strata.llm.storage import stored


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that break a quality rule."""
    return quality_rules.filter_documents(docs)


def repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that came earlier in the corpus, and documents made of nothing else."""
    return line_dedup.remove_repeated_lines(docs).select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return ngram_join.keep_one_of_each(docs)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a text of the benchmark."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts; every row's ids decode to its text again, or the job fails."""
    ranks = byte_bpe.read_ranks()
    rows = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks)
    whole = "decoded = cast(coalesce(text, '') as binary)"
    checked = f"if({whole}, token_ids, raise_error(concat('ids do not decode to the text of document ', doc_id)))"
    return rows.selectExpr("doc_id", "lang", "source", "octet_length(token_ids) div 4 as n_tokens", f"{checked} as token_ids")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", quality),
    ("line dedup", repeated_lines),
    ("n-gram Jaccard join", near_duplicates),
    ("benchmark decontamination", benchmark_leaks),
    ("byte-level BPE", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
