"""From raw documents to packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

The corpus folder contains ``documents.parquet``, ``labels.parquet`` and ``benchmark.parquet``. Each
stage takes (spark, docs, sf_dir), and all but the last preserve the document schema. See each
stage's operator for how it handles null or empty text, null ids, duplicate rows and empty tables.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthwatt.llm.corpus import PACKING_TOKENIZER, train_quality_ranker, read_table
from hearthwatt.llm.decontamination import decontaminate
from hearthwatt.llm.near_duplicates import drop_near_duplicates
from hearthwatt.llm.packing import pack_documents
from hearthwatt.llm.quality import drop_low_quality_documents
from hearthwatt.llm.repeats import remove_duplicate_substrings
from hearthwatt.llm.tasks import PassthroughColumns, checkpoint_to_scratch
from hearthwatt.llm.tokenizing import resolve_vocabulary_path
from hearthwatt.session import build_session
from hearthwatt.sources.scratch import Scratch


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a ranker trained on the labels; keep all if there are no labels."""
    return drop_low_quality_documents(docs, train_quality_ranker(docs, sf_dir))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each group of near duplicates."""
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 20 or more words that also occur earlier in the corpus."""
    passthrough = PassthroughColumns(docs)
    return _drop_emptied_documents(
        remove_duplicate_substrings(passthrough.rows), passthrough
    )


def remove_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove every passage that quotes a benchmark item."""
    passthrough = PassthroughColumns(docs)
    benchmark = read_table(spark, sf_dir, "benchmark")
    return _drop_emptied_documents(
        decontaminate(passthrough.rows, benchmark), passthrough
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into 4,096-token sequences, returning one row per chunk."""
    chunks = pack_documents(docs, resolve_vocabulary_path(PACKING_TOKENIZER))
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


def _drop_emptied_documents(
    cleaned_df: DataFrame, passthrough: PassthroughColumns
) -> DataFrame:
    """Drop documents with all words removed, restore passthrough columns and update ``n_chars``."""
    is_emptied = (F.col("n_removed") > 0) & (F.col("n_removed") == F.col("n_words"))
    docs = passthrough.restore(cleaned_df.filter(~is_emptied))
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("minhash_near_dedup", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("benchmark_decontamination", remove_benchmark),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, checkpointing each result to the shared directory."""
    scratch = Scratch(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_to_scratch(scratch, stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("corpus", help="the folder with the input tables")
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus).write.parquet(arguments.output)
