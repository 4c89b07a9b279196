"""From raw documents to token ids: filter, deduplicate, mix and encode a corpus.

Every stage takes (spark, docs, folder) and returns a DataFrame; ``run`` writes each result as
Parquet in the shared checkpoint folder and hands it to the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.llm import byte_bpe, jobs, language_id, near_duplicates, quality_cascade, source_mixing
from matchmart.sources.checkpoint import reliable_checkpoint


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    return quality_cascade.keep_good(docs)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters or without a clear language.

    If no document has a language label, only those without letters are dropped.
    """
    model = language_id.train(docs)
    return language_id.keep_identified(docs, model, min_score=0.5)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates, by five-word shingles."""
    copies = near_duplicates.near_duplicate_groups(docs).where("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights."""
    return source_mixing.SourceMix(docs, source_mixing.word_count(F.col("text"))).mixed()


def encode_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document of the mix."""
    return byte_bpe.encode(docs, byte_bpe.read_ranks(jobs.tokenizer_file(jobs.RANK_FILE)))


STAGES = [
    ("quality rules", keep_good_text),
    ("language identification", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("source mix", mix_sources),
    ("token ids", encode_text),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = jobs.documents(spark, folder)
    for name, stage in STAGES:
        docs = reliable_checkpoint(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
