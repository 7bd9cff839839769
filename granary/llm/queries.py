"""The corpus operators applied to the tables of a data folder, with production parameters.

``TOKENIZER_DIR`` names the folder with the public vocabularies.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm import cutting_stock, embeddings, hosts, language, lines, mixing, packing, pages, simhash, tokens, toxicity


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(parts: int) -> Column:
    """The fold of a document, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts, F.lit(0))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents grouped by SimHash fingerprints at most two bits apart."""
    return simhash.near_duplicates(_table(spark, root, "documents"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity, learned from the labels outside fold 0 of 5."""
    labels = _table(spark, root, "labels").where(_fold(5) != 0)
    docs = _table(spark, root, "documents").select("doc_id", "text")
    examples = toxicity.fit(docs, labels)
    return toxicity.score_toxicity(docs, examples).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "evidence",
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's language, learned from the documents outside fold 2 of 4."""
    docs = _table(spark, root, "documents")
    model = language.fit(docs.where(_fold(4) != 2), _vocabulary("piece_bpe_32k.model"))
    return language.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", F.col("lang_score").alias("score")
    )


def documents_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that three or more sources share."""
    return lines.remove_boilerplate(_table(spark, root, "documents")).select("doc_id", "source", "lines_removed", "text")


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings linked at a cosine of 0.9 or more; the smallest id of each group is kept."""
    linked = embeddings.link_vectors(_table(spark, root, "embeddings"))
    return linked.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return packing.pack(packing.cut_into_pieces(docs, _vocabulary("byte_bpe_50k.json")))


def documents_by_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Every document's measures and whether it and its source pass the quality rules."""
    return hosts.judge(_table(spark, root, "documents")).drop("host")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words taken of each document by a mix of one and a half times the corpus."""
    return mixing.mix_sources(_table(spark, root, "documents")).drop("source")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Every document's bytes and tokens, and whether it exceeds 512 tokens."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    counted = tokens.add_token_counts(docs, _vocabulary("byte_bpe_50k.json"))
    return counted.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > 512).alias("over_limit"),
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return pages.extract_text(_table(spark, root, "pages").select("page_id", "url", "html")).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def documents_packed_by_patterns(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens by planned patterns of lengths."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return cutting_stock.pack_by_patterns(cutting_stock.cut_documents(docs, _vocabulary("byte_bpe_50k.json")))
