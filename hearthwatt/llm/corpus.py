"""Table access, tokenizer and holdout split shared by the built-in queries and the pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthwatt.llm.quality import Ranker, fit_ranker, pairs_from_labels

PACKING_TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout split used to measure accuracy."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def train_quality_ranker(documents: DataFrame, corpus_dir: str) -> Ranker:
    """Train a quality ranker on the corpus ``labels`` table, excluding the holdout split."""
    train_labels = read_table(documents.sparkSession, corpus_dir, "labels").filter(
        ~is_held_out()
    )
    return fit_ranker(documents, pairs_from_labels(train_labels))
