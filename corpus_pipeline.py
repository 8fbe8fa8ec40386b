"""From raw documents to token ids: filter, de-duplicate, decontaminate and encode a corpus.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame; all but the last
keep the columns of ``docs``. ``run`` writes each stage's result as Parquet in the shared
work folder and reads it again for the next, so that a failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm import bpe, decontamination, line_dedup, near_duplicates, quality
from quoteflow.llm.jobs import tokenizer_file
from quoteflow.session import new_work_dir

#: Documents that are less likely of good quality go.
LEAST_QUALITY = 0.5


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects. An empty text is not judged."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    score = quality.scorer(spark.sparkContext.broadcast(quality.fit(docs, labels)))
    empty = F.coalesce(F.length(F.trim("text")) == 0, F.lit(True))
    return docs.where((score("text") >= LEAST_QUALITY) | empty)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take out lines that nearly repeat an earlier line, and documents of which nothing is left.

    A null or empty text stays as it is; rows that share an id count as one document.
    """
    deduped = line_dedup.dedupe_lines(docs)
    left = deduped.where((F.col("n_removed_lines") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    if "n_chars" in docs.columns:
        changed = F.when(F.col("n_removed_lines") > 0, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))
        left = left.withColumn("n_chars", changed)
    return left.select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Documents without words, and rows without an id, all stay; so do rows that share the smallest id.
    """
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark. A null text holds none."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    passages = max(docs.columns, key=len) + "_passages"  # no column of the documents has this name
    found = decontamination.find_passages(docs, benchmark, column=passages)
    return found.where(F.size(F.col(f"`{passages}`")["spans"]) == 0).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The byte-level token ids of each document, and whether they decode to its text. A null text counts as empty."""
    encoded = bpe.encode_decode(docs, tokenizer_file("byte_bpe_50k.json"), with_text=True)
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", same.alias("exact"))


STAGES = [
    ("quality", keep_good_quality),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark passages", drop_contaminated),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents and return the last one's result."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = new_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
