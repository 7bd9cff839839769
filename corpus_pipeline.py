"""Turn raw documents into packed training sequences, stage by stage."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm import language, lines, mixing, packing, simhash
from granary.llm.text import materialise


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language can be told; the others hold no text in a known language."""
    model = language.fit(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    told = language.identify(docs, model).where(F.col("lang_pred") != language.UNDETERMINED)
    return told.select(*docs.columns)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that many sources share, and documents of nothing else."""
    cleaned = lines.remove_boilerplate(docs).where("lines_removed = 0 OR text RLIKE '[^\\\\s]'")
    return cleaned.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the mix asks for, in whole copies."""
    return mixing.repeat_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 1024 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(packing.cut_into_pieces(docs, tokenizer))


STAGES = [
    ("language ID", identify_language),
    ("line dedup", remove_boilerplate),
    ("SimHash near-dedup", remove_near_duplicates),
    ("mixing sources", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each one's result is written and reread."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
