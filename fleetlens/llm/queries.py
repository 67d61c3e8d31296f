"""The corpus operators with production settings over the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens import session
from fleetlens.llm import (alignment, decontamination, language, license_scan, line_dedup, packing, pages, quality,
                           resharding, shingle_join, spelling, token_files, vector_dedup)
from fleetlens.llm.shared import written
from fleetlens.sources.tables import read_table


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(folds: int, fold: int) -> F.Column:
    """Whether a document belongs to the fold that no model learns from."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds == fold


def token_stream(spark: SparkSession, root: str) -> DataFrame:
    """All documents as token files, read back: where each starts and a checksum of its ids."""
    folder = session.new_work_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, root, "documents"), folder, tokenizer_path("word_bpe_49k.json"),
                                  end_id=2)
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of at most 1,024 ids, with a checksum of each piece."""
    pieces = packing.pack(read_table(spark, root, "documents"), tokenizer_path("byte_bpe_50k.json"), end_id=0)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, learned from the rows outside the held-out fifth."""
    docs = read_table(spark, root, "documents")
    model = language.train(docs.where(~held_out(5, 0)))
    return language.predict(docs.withColumn("held_out", held_out(5, 0)), model, ["doc_id", "held_out"])


def quality_labels(docs: DataFrame, labels: DataFrame, most: int = 4000) -> DataFrame:
    """``text`` and ``label`` of up to ``most`` distinct labelled texts, without the held-out third.

    They are the texts with the lowest hashes. They are chosen by ids and hashes alone, and only their texts are
    then fetched; null texts count as empty, and of rows with the same text one is chosen.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    hashed = docs.where(~held_out(3, 1)).select("doc_id", F.xxhash64(text).alias("text_hash"))
    marked = labels.where("quality IN (0, 1)").select("doc_id", F.col("quality").cast("int").alias("label"))
    chosen = (hashed.join(marked, "doc_id").groupBy("text_hash").agg(F.min(F.struct("doc_id", "label")).alias("first"))
              .orderBy("text_hash").limit(most).select("first.doc_id", "text_hash", "first.label"))
    fetched = (docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_hash"))
               .join(F.broadcast(chosen), ["doc_id", "text_hash"]).select("text", "label"))
    return written(fetched, "labelled-texts")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of each document, learned from the labelled rows outside the held-out third."""
    docs = read_table(spark, root, "documents")
    model = quality.train(quality_labels(docs, read_table(spark, root, "labels")))
    scored = quality.predict(docs.withColumn("held_out", held_out(3, 1)), model, ["doc_id", "held_out"])
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices in every document."""
    return license_scan.scan(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")


def grown_shards(spark: SparkSession, root: str) -> DataFrame:
    """The corpus moved from 32 shards, dealt by text, to 40 of nearly equal bytes."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    moved = resharding.reshard(docs, F.pmod(F.xxhash64("text"), F.lit(32)), 32, 40, session.new_work_dir(spark, "shards"))
    return moved.select("doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
                        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and components of all embeddings with a cosine of at least 0.98 within their label."""
    return vector_dedup.link_vectors(read_table(spark, root, "embeddings"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the place."""
    return decontamination.find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark")).drop("text_key")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 90 of 100 three-word shingles."""
    return shingle_join.join_similar(read_table(spark, root, "documents"), shingle=3, percent=90)


def unrepeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the lines that earlier ones repeat."""
    return line_dedup.drop_repeated_lines(read_table(spark, root, "documents"))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in every document."""
    found = alignment.align(read_table(spark, root, "documents"), tokenizer_path("byte_bpe_50k.json"),
                            tokenizer_path("piece_bpe_32k.model"), ["doc_id"])
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """The longer words of all documents, each with the frequent word that it is probably a variant of."""
    words = written(spelling.count_words(read_table(spark, root, "documents")), "words")
    return spelling.group_variants(words)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return pages.extract(read_table(spark, root, "pages"), ["page_id", "url"])
