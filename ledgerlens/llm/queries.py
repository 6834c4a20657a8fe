"""The operators applied to whole tables of a folder."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import decontamination, divergence, jaccard, language, lines, mixing, passages, quality, secrets, tokens, urls, vectors
from ledgerlens.session import work_dir

END_OF_DOCUMENT = 2
#: Weights of the sources in turn; the mix has half as many words again as all sources, none more than twice its own.
MIX = {"weights": (3, 1, 2), "share": 1.5, "limit": 2.0}


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = table(spark, sf_dir, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model = language.train(docs.where("not held_out"))
    return docs.select("doc_id", "held_out", language.predict_language(F.col("text"), model).alias("p")).select("doc_id", "held_out", "p.*")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    docs = table(spark, sf_dir, "documents")
    model = quality.train(docs, table(spark, sf_dir, "labels"))
    return docs.select("doc_id", quality.quality(F.col("text"), model).alias("q")).select("doc_id", "q.*")


def page_url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rule and verdict for the URL of every page."""
    url = F.col("url")
    pages = table(spark, sf_dir, "pages").select("page_id", urls.url_host(url).alias("host"), urls.url_path(url).alias("path"),
                                                 urls.url_terms(url).alias("terms"))
    rule = urls.rule_for(F.col("host"), F.col("path"))
    return pages.select("page_id", "host", "path", rule["rule"].alias("rule"),
                        F.coalesce(rule["verdict"], urls.vocabulary_verdict(F.col("terms"))).alias("verdict"), "terms.*")


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place, length and checksum in token files that hold them all."""
    return tokenized(table(spark, sf_dir, "documents"))


def tokenized(docs: DataFrame) -> DataFrame:
    """Write documents as token files and read them back."""
    tokenizer = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    folder = work_dir(docs.sparkSession, "tokens")
    files = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return tokens.read_token_files(tokens.write_token_files(docs, folder, tokenizer, files, end=END_OF_DOCUMENT), ids=False)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    mix = mixing.plan_mix(table(spark, sf_dir, "documents"), **MIX, shards=int(spark.conf.get("spark.sql.shuffle.partitions")))
    copies = mix.taken.groupBy("key").agg(F.countDistinct("copy").alias("copies"))
    return (mix.sizes.join(copies, "key", "left")
            .select(F.col("key").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.coalesce("copies", F.lit(0))).alias("taken"), "source"))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts, places and a digest of those that count alone."""
    spans = F.col("spans")
    return secrets.find_secrets(table(spark, sf_dir, "documents")).select(
        "doc_id", *[secrets.count_of(spans, k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
        F.sha2(secrets.spans_text(secrets.alone_of(spans)), 256).alias("base_sha256"), secrets.spans_text(spans).alias("spans"))


def similar_document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of similar documents that every document belongs to."""
    return jaccard.similar_documents(table(spark, sf_dir, "documents"))


def benchmark_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, edited copies included."""
    return decontamination.find_benchmark_copies(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))


def similar_line_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of similar lines that every line belongs to, and which one stays."""
    return lines.similar_lines(table(spark, sf_dir, "documents")).drop("line")


def repeated_document_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passages of 50 words or more that stand in more than one place."""
    return passages.repeated_passages(table(spark, sf_dir, "documents"))


def vector_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every vector's code and how much is lost by it, alone and over all vectors with its label."""
    found = vectors.compress_vectors(table(spark, sf_dir, "embeddings"))
    labels = found.rows.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    code = F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    return found.rows.join(labels, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(vectors.digest(found.codebooks)).alias("codebooks_sha256"))


def source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far the sources of each language lie apart, and the terms that set each one off."""
    return divergence.source_divergence(table(spark, sf_dir, "documents"))
