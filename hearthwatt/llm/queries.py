"""Queries that run each operator with production settings on a folder of ``<table>.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthwatt.llm import warc
from hearthwatt.llm.chats import format_chats
from hearthwatt.llm.corpus import (
    PACKING_TOKENIZER,
    is_held_out,
    train_quality_ranker,
    read_table,
)
from hearthwatt.llm.decontamination import decontaminate
from hearthwatt.llm.main_text import extract_main_text
from hearthwatt.llm.near_duplicates import cluster_near_duplicates
from hearthwatt.llm.nearest import quantize, find_nearest_neighbours
from hearthwatt.llm.packing import pack_documents
from hearthwatt.llm.quality import rank_documents
from hearthwatt.llm.repeats import remove_duplicate_substrings
from hearthwatt.llm.token_counts import count_tokens, load_pieces
from hearthwatt.llm.tokenizing import resolve_vocabulary_path
from hearthwatt.sources.scratch import Scratch


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(read_table(spark, folder, "pages"))


def maximal_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Render conversations that are not a prefix of another and count the characters trained on."""

    def add_span_length(acc: Column, span: Column) -> Column:
        return acc + span["end"] - span["start"]

    trained_chars = F.aggregate("trained", F.lit(0).cast("long"), add_span_length)
    chats = format_chats(read_table(spark, folder, "conversations"))
    return chats.select(
        "conv_id", "part", "n_turns", "text", trained_chars.alias("n_trained_chars")
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's benchmark contamination: overlapping words and matched items."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return decontaminate(documents, read_table(spark, folder, "benchmark")).select(
        "doc_id",
        "n_words",
        F.col("n_removed").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_removed") > 0).alias("contaminated"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster."""
    return cluster_near_duplicates(read_table(spark, folder, "documents"))


def word_piece_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's tokens by greedy matching against a 32,000-piece vocabulary."""
    pieces = load_pieces(resolve_vocabulary_path("piece_bpe_32k.model"))
    return count_tokens(read_table(spark, folder, "documents"), pieces)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    documents = read_table(spark, folder, "documents")
    return rank_documents(documents, train_quality_ranker(documents, folder)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        F.col("kept").cast("int").alias("predicted"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 10 inner-product neighbours of every 100th embedding, excluding itself."""
    embeddings = read_table(spark, folder, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding").alias("vector"))
    return find_nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 100 == 0))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position and checksum."""
    documents = read_table(spark, folder, "documents")
    return pack_documents(documents, resolve_vocabulary_path(PACKING_TOKENIZER)).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that duplicate an earlier passage, and hash the remainder."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    normalised_text = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"\s{2,}|[\x09-\x0D]", " "
    )
    return remove_duplicate_substrings(documents).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.trim(normalised_text), 256).alias("kept_sha256"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to WARC archives in scratch storage, then read back and list the records."""
    records = warc.pages_to_chunks(read_table(spark, folder, "pages"))
    archives = warc.write_archives(records, Scratch(spark, "archives").folder.uri)
    return warc.list_records(warc.read_archives(archives)).select(
        F.col("headers")[warc.PAGE_ID_HEADER].cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("original")[warc.PAGE_ID_HEADER].cast("long").alias("refers_to"),
    )
