"""Near-duplicate clustering using an inverted-index join on MinHash signature coordinates.

1. Deduplicate identical shingle sets, and index one representative of each under every (coordinate,
   value) pair of its signature. Two documents that collide in enough coordinates must share a
   posting list in both their *prefixes* (their shortest lists), so a document that is the only
   entry in all its prefix lists is pruned.
2. Partition the remaining candidates into size-bounded *cells* by *leader*, the most typical
   document in their lists. Each cell counts collisions, verifies pairs that meet the collision
   threshold on their full shingle sets, and labels its clusters. The leader is replicated to all
   its cells, so even a very large group gets a single label.
3. If a posting list still spans several labels, replicate the documents outside its main label to
   the list's other cells, so that no cross-cell pair is missed.

A cluster of close duplicates therefore costs one comparison per member, regardless of its size.
Only documents that resemble a large cluster without matching it are compared with all its members,
one cell at a time.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthwatt.llm.minhash import MinHashConfig, merge_clusters
from hearthwatt.llm.tasks import (
    Columns,
    PassthroughColumns,
    select_id_and_text,
    map_chunks,
    map_groups,
    checkpoint_to_scratch,
)
from hearthwatt.operators.components import connected_components
from hearthwatt.operators.relations import null_safe_join, all_not_null, union_all
from hearthwatt.sources.scratch import Scratch

CELL_BYTES = 4 << 20
# Per-document overhead added to the text size when sizing cells.
ROW_OVERHEAD_BYTES = 512
DEFAULT_MINHASH_CONFIG = MinHashConfig()


def cluster_near_duplicates(
    documents: DataFrame,
    likeness: MinHashConfig = DEFAULT_MINHASH_CONFIG,
    cell_bytes: int = CELL_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each input row.

    Text is tokenized on ASCII whitespace, with A to Z lowercased. Documents are connected if their
    shingle sets meet the similarity threshold. ``component_id`` is the minimum id in the connected
    component, and that document is the one kept. Null and empty texts have no shingles and match
    nothing. Duplicate rows each get the same result. A row with a null ``doc_id`` matches nothing,
    has a null component and is kept. Columns other than ``doc_id`` and ``text`` are not read.

    Args:
        cell_bytes: bytes of text that one task compares at a time. Only affects performance.
    """
    spark = documents.sparkSession
    texts = select_id_and_text(documents)
    with Scratch(spark, "near-duplicates") as scratch:
        schema = "doc_id long, n_shingles long, digest binary, signature array<long>"
        signatures = checkpoint_to_scratch(
            scratch, map_chunks(texts, partial(_compute_signatures, likeness), schema)
        )
        valid_signatures = signatures.filter(
            all_not_null("doc_id") & (F.col("n_shingles") > 0)
        )
        by_digest = valid_signatures.groupBy("digest")
        exact_matches = null_safe_join(
            valid_signatures, by_digest.agg(F.min("doc_id").alias("label")), ["digest"]
        )
        representatives = by_digest.agg(
            F.min("doc_id").alias("doc_id"), F.first("signature").alias("lists")
        )

        prefixes = checkpoint_to_scratch(
            scratch, _find_prefix_candidates(representatives, likeness.least_collisions)
        )
        candidates = _deduplicate_by_id(
            texts.filter(all_not_null("text")).join(prefixes, "doc_id")
        )
        row_bytes = F.octet_length("text") + ROW_OVERHEAD_BYTES
        candidates = checkpoint_to_scratch(
            scratch, candidates.withColumn("weight", row_bytes)
        )
        labels = checkpoint_to_scratch(
            scratch, _cluster_within_cells(candidates, likeness, cell_bytes)
        )
        probes = checkpoint_to_scratch(scratch, _visits(candidates, labels))
        cross_cell_edges = _find_cross_cell_edges(
            candidates, labels, probes, likeness, cell_bytes
        )

        edges = union_all(
            df.select("doc_id", "label")
            for df in (exact_matches, labels, cross_cell_edges)
        )
        components = connected_components(edges.toDF("a", "b"), [])
        component_id = F.coalesce("component", "doc_id")
        clusters = signatures.join(
            components, F.col("doc_id") == F.col("node"), "left"
        ).select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        )
        return checkpoint_to_scratch(Scratch(spark, "classes"), clusters)


def drop_near_duplicates(
    documents: DataFrame, likeness: MinHashConfig = DEFAULT_MINHASH_CONFIG
) -> DataFrame:
    """Keep one row per cluster from :func:`cluster_near_duplicates`, preserving all columns."""
    passthrough = PassthroughColumns(documents)
    duplicate_ids = (
        cluster_near_duplicates(documents, likeness)
        .filter(~F.col("kept"))
        .select("doc_id")
    )
    df = passthrough.rows
    has_id = all_not_null("doc_id")
    deduplicated = _deduplicate_by_id(df.filter(has_id)).join(
        duplicate_ids, "doc_id", "left_anti"
    )
    return passthrough.restore(deduplicated.unionByName(df.filter(~has_id)))


def _deduplicate_by_id(rows: DataFrame) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    return rows.withColumn("copy", row_number).filter("copy = 1").drop("copy")


def _compute_signatures(likeness: MinHashConfig, chunk: pa.RecordBatch) -> Columns:
    shingle_sets = likeness.shingle_sets(chunk["text"])
    return {
        "doc_id": chunk["doc_id"],
        "n_shingles": [len(shingles) for shingles in shingle_sets],
        "digest": [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
        "signature": [likeness.signature(shingles) for shingles in shingle_sets],
    }


def _find_prefix_candidates(signatures: DataFrame, min_collisions: int) -> DataFrame:
    """Return the documents that share a posting list in their ``prefix`` with another document.

    ``standing`` is a sort key that is lowest for the most typical document, meaning the one with
    the longest posting lists.
    """
    postings = signatures.select("doc_id", F.explode("lists").alias("list"))
    list_lengths = (
        postings.groupBy("list").agg(F.count("*").alias("length")).filter("length > 1")
    )
    prefix_length = F.size("lists") - (min_collisions - 1)
    return (
        null_safe_join(postings, list_lengths, ["list"])
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("length", "list"))).alias("lists"),
            (-F.sum("length")).alias("rarity"),
        )
        .filter(prefix_length > 0)
        .select(
            "doc_id",
            F.slice(F.col("lists.list"), 1, prefix_length).alias("prefix"),
            F.struct("rarity", "doc_id").alias("standing"),
        )
    )


def _split_groups_by_size(
    rows: DataFrame, group_col: str, cell_bytes: int
) -> DataFrame:
    """Add a ``part`` salt that splits each group into buckets of about ``cell_bytes`` by ``weight``."""
    part_counts = rows.groupBy(group_col).agg(
        F.ceil(F.sum("weight") / cell_bytes).alias("parts")
    )
    salt = F.pmod(F.xxhash64(group_col, "doc_id"), F.col("parts"))
    return null_safe_join(rows, part_counts, [group_col]).withColumn("part", salt)


def _build_postings(candidates: DataFrame) -> DataFrame:
    return candidates.withColumn("list", F.explode("prefix")).drop("prefix", "text")


def _cluster_within_cells(
    candidates: DataFrame, likeness: MinHashConfig, cell_bytes: int
) -> DataFrame:
    """Return a cluster ``label`` per document and ``cell``. ``guest`` flags replicated leaders."""
    postings = _build_postings(candidates)
    leaders = postings.groupBy("list").agg(F.min("standing").alias("leader"))
    doc_leaders = (
        null_safe_join(postings, leaders, ["list"])
        .groupBy("doc_id")
        .agg(F.min("leader")["doc_id"].alias("leader"), F.max("weight").alias("weight"))
    )
    member = F.struct("doc_id", F.lit(False).alias("guest"))
    leader_replica = F.struct(
        F.col("leader").alias("doc_id"), F.lit(True).alias("guest")
    )
    assignments = (
        _split_groups_by_size(doc_leaders, "leader", cell_bytes)
        .select(
            F.xxhash64("leader", "part").alias("cell"),
            F.inline(F.array(member, leader_replica)),
        )
        .groupBy("cell", "doc_id")
        .agg(F.min("guest").alias("guest"), F.max("guest").alias("leads"))
    )

    def cluster_cell(cell: pa.Table) -> Columns:
        cell = cell.sort_by([("leads", "descending"), ("doc_id", "ascending")])
        labels = merge_clusters(likeness, cell["text"], cell["doc_id"].to_numpy())
        return {name: cell[name] for name in ("cell", "doc_id", "guest")} | {
            "label": labels
        }

    members = null_safe_join(
        assignments, candidates.select("doc_id", "text"), ["doc_id"]
    )
    return map_groups(
        "cell",
        [members],
        cluster_cell,
        "cell long, doc_id long, guest boolean, label long",
    )


def _visits(candidates: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the other cells that each document must probe.

    These are the cells where it shares a prefix list with a document that has a different label.
    """
    postings = _build_postings(
        candidates.join(labels.filter(~F.col("guest")), "doc_id")
    )
    main_labels = postings.groupBy("list").agg(
        F.min_by("label", "standing").alias("main"),
        ((F.min("cell") < F.max("cell")) & (F.min("label") < F.max("label"))).alias(
            "unsettled"
        ),
    )
    postings = null_safe_join(postings, main_labels.filter("unsettled"), ["list"])
    is_main = F.col("label") == F.col("main")
    target_cells = postings.groupBy("list", F.col("cell").alias("stop")).agg(
        F.max(is_main).alias("has_main"),
        F.when(F.min("label") == F.max("label"), F.min("label")).alias("only_label"),
    )
    # Two documents outside the main label only need comparing once, in the cell with the lower id.
    lower_cell_has_other_label = (F.col("stop") < F.col("cell")) & ~F.col(
        "only_label"
    ).eqNullSafe(F.col("label"))
    return (
        null_safe_join(postings.filter(~is_main), target_cells, ["list"])
        .filter(
            (F.col("has_main") & (F.col("stop") != F.col("cell")))
            | lower_cell_has_other_label
        )
        .select("doc_id", "label", "weight", F.col("stop").alias("cell"))
        .distinct()
    )


def _find_cross_cell_edges(
    candidates: DataFrame,
    labels: DataFrame,
    probes: DataFrame,
    likeness: MinHashConfig,
    cell_bytes: int,
) -> DataFrame:
    """Return edges between cluster labels, salting each cell's probes to bound the group size."""
    salted_probes = _split_groups_by_size(probes, "cell", cell_bytes)
    cell_parts = salted_probes.select("cell", "part").distinct()
    targets = null_safe_join(cell_parts, labels.filter(~F.col("guest")), ["cell"])
    group_key = F.xxhash64("cell", "part").alias("meeting")
    assignments = union_all(
        df.select(group_key, "doc_id", "label", F.lit(df is targets).alias("host"))
        for df in (targets, salted_probes)
    )

    def find_edges(members: pa.Table) -> Columns:
        members = members.sort_by("label")
        old_labels = members["label"].to_numpy()
        new_labels = merge_clusters(
            likeness, members["text"], old_labels, members["host"].to_numpy()
        )
        edges = np.unique(
            np.stack([old_labels, new_labels])[:, old_labels != new_labels], axis=1
        )
        return {"doc_id": edges[0], "label": edges[1]}

    members = null_safe_join(
        assignments, candidates.select("doc_id", "text"), ["doc_id"]
    )
    return map_groups("meeting", [members], find_edges, "doc_id long, label long")
