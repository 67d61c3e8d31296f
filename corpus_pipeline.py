"""Turns raw documents into packed training sequences, one written table after another.

Each stage takes the documents that the one before it kept:

1. quality: documents that the quality classifier rejects go;
2. lines: lines that repeat an earlier one go, and with them documents left without any text;
3. copies: of each group of similar documents the one with the smallest id stays;
4. benchmark: documents that hold a benchmark item go;
5. packing: the rest becomes sequences of at most 1,024 token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import decontamination, line_dedup, packing, quality, queries, shingle_join
from fleetlens.llm.shared import written
from fleetlens.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a quality score of at least 0.5."""
    model = quality.train(queries.quality_labels(docs, read_table(spark, sf_dir, "labels")))
    scored = quality.predict(docs, model, [F.struct(*docs.columns).alias("document")])
    return scored.where("score >= 0.5").select("document.*")


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without repeated lines; those that consisted of nothing else go."""
    kept = line_dedup.drop_repeated_lines(docs).where("dropped_lines = 0 OR trim(replace(text, '\n', '')) <> ''")
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.when(F.col("dropped_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
                               .cast(docs.schema["n_chars"].dataType))
    return kept.select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares at least 80 of 100 five-word shingles.

    Of rows that repeat a ``doc_id``, or have none and repeat a text, one stays.
    """
    groups = shingle_join.join_similar(docs, shingle=5, percent=80)
    copies = groups.where("doc_id <> component_id").select("doc_id").distinct()
    unnamed = F.when(F.col("doc_id").isNull(), F.xxhash64("text"))
    return (docs.join(copies, "doc_id", "left_anti").withColumn("unnamed", unnamed)
            .dropDuplicates(["doc_id", "unnamed"]).select(*docs.columns))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = decontamination.find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    same = F.col("d.doc_id").eqNullSafe(F.col("l.doc_id")) & (F.xxhash64("d.text") == F.col("l.text_key"))
    return docs.alias("d").join(leaks.select("doc_id", "text_key").distinct().alias("l"), same, "left_anti")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents, dealt over sequences of at most 1,024 ids."""
    return packing.pack(docs, queries.tokenizer_path("byte_bpe_50k.json"), end_id=0)


STAGES = [("quality", keep_good), ("lines", drop_lines), ("copies", drop_copies), ("benchmark", drop_leaks),
          ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
