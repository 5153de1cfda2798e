"""Render chat logs as training text, dropping conversations that are prefixes of longer ones.

Services often log the full history on each request, so a ten-turn conversation also appears as
snapshots with two, four, six and eight turns. A rolling hash of every prefix identifies these
snapshots, an anti-join removes them, and the remaining conversations are rendered.

Only the DataFrame API is used. Turns are split into *parts* covering a bounded range of turn
numbers, so a conversation of any length is distributed across tasks. Conversation-level windows
process only one small summary row per part.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthwatt.functions.numeric import floor_divide
from hearthwatt.llm.tasks import checkpoint_to_scratch
from hearthwatt.operators.relations import null_safe_join
from hearthwatt.sources.scratch import Scratch

TURNS_PER_PART = 1024
UNKNOWN_ROLE = "unknown"
# Two independent 64-bit hashes make up the fingerprint of a prefix.
_HASH_COLUMNS = ("first_hash", "second_hash")
_PART_KEY_COLUMNS = ["conv_id", "part"]


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, role, newline, text, ``closing``, newline.

    Attributes:
        trained_role: the role whose messages, including closing tokens, are training targets.
    """

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_role: str = "assistant"

    def defused(self, text: Column) -> Column:
        """Escape special tokens by inserting a space, so that messages cannot inject a turn."""
        for token in (self.opening, self.closing):
            text = F.replace(text, F.lit(token), F.lit(f"{token[:1]} {token[1:]}"))
        return text


DEFAULT_TEMPLATE = ChatTemplate()


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render conversations in ``turns`` (conv_id, turn, role, text), dropping prefix duplicates.

    Conversations are compared by their sequence of roles and texts, regardless of turn numbering.
    Among exact duplicates, the lowest ``conv_id`` is kept. The output has one row per conversation
    and ``part`` (the turn number floor-divided by ``turns_per_part``), so only very long
    conversations span several rows. Each row holds ``n_turns``, the rendered ``text``, and the
    character spans of the training targets in ``trained``.

    Null text defaults to empty, a null role to ``unknown``, and a null turn number to 0. Rows with
    a null ``conv_id`` are dropped. Identical rows are deduplicated; distinct rows that share a turn
    number are all kept, ordered by digest. Other columns are ignored.
    """
    if turns_per_part < 1:
        raise ValueError("part_turns must be at least 1")
    turns = _normalise_turns(turns, turns_per_part)
    parts = checkpoint_to_scratch(
        Scratch(turns.sparkSession, "chats"),
        turns.groupBy(*_PART_KEY_COLUMNS).agg(
            _collect_sorted_turns()["digest"].alias("digests")
        ),
    )
    retained_parts = null_safe_join(
        parts.select(*_PART_KEY_COLUMNS),
        _find_maximal_conversations(_hash_prefixes(parts)),
        ["conv_id"],
        "left_semi",
    )
    grouped_turns = (
        turns.join(retained_parts, _PART_KEY_COLUMNS, "left_semi")
        .groupBy(*_PART_KEY_COLUMNS)
        .agg(_collect_sorted_turns("role", "text").alias("turns"))
    )
    return _render_parts(grouped_turns, template)


def _normalise_turns(turns: DataFrame, turns_per_part: int) -> DataFrame:
    filled_df = turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit(0)).alias("turn"),
        F.coalesce("role", F.lit(UNKNOWN_ROLE)).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    digest = F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)
    return filled_df.withColumns(
        {"part": floor_divide(F.col("turn"), turns_per_part), "digest": digest}
    )


def _collect_sorted_turns(*columns: str) -> Column:
    return F.sort_array(F.collect_set(F.struct("turn", "digest", *columns)))


def _hash_prefixes(parts: DataFrame) -> DataFrame:
    """Fingerprint every conversation prefix, flagging the full conversation as ``whole``.

    A prefix's hash is the XOR of its (position, turn) hashes. It is computed as a running XOR
    within each part, combined with the XOR of all preceding parts.
    """
    conv_window = Window.partitionBy("conv_id").orderBy("part")
    preceding_window = conv_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = conv_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    part_offsets = parts.select(
        *_PART_KEY_COLUMNS, F.size("digests").alias("size")
    ).select(
        *_PART_KEY_COLUMNS,
        F.coalesce(F.sum("size").over(preceding_window), F.lit(0)).alias("before"),
        F.sum("size").over(full_window).alias("total"),
    )
    prefix_length = F.col("before") + F.col("index") + 1
    turn_hashes = (
        parts.join(part_offsets, _PART_KEY_COLUMNS)
        .select(*part_offsets.columns, F.posexplode("digests").alias("index", "digest"))
        .select(
            *_PART_KEY_COLUMNS,
            prefix_length.alias("length"),
            (prefix_length == F.col("total")).alias("whole"),
            *(
                F.xxhash64(F.lit(hash_col), prefix_length, "digest").alias(hash_col)
                for hash_col in _HASH_COLUMNS
            ),
        )
    )
    preceding_hashes = (
        turn_hashes.groupBy(*_PART_KEY_COLUMNS)
        .agg(*(F.bit_xor(hash_col).alias(hash_col) for hash_col in _HASH_COLUMNS))
        .select(
            *_PART_KEY_COLUMNS,
            *(
                F.bit_xor(hash_col).over(preceding_window).alias(f"{hash_col}_before")
                for hash_col in _HASH_COLUMNS
            ),
        )
    )
    running_window = Window.partitionBy(*_PART_KEY_COLUMNS).orderBy("length")
    rolling_hashes = {
        hash_col: F.bit_xor(hash_col)
        .over(running_window)
        .bitwiseXOR(F.coalesce(f"{hash_col}_before", F.lit(0)))
        for hash_col in _HASH_COLUMNS
    }
    return turn_hashes.join(preceding_hashes, _PART_KEY_COLUMNS).withColumns(
        rolling_hashes
    )


def _find_maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Return one ``conv_id`` per distinct conversation that is not a proper prefix of another."""
    join_keys = ["length", *_HASH_COLUMNS]
    conversations = (
        prefixes.filter("whole")
        .groupBy(*join_keys)
        .agg(F.min("conv_id").alias("conv_id"))
    )
    proper_prefixes = prefixes.filter(~F.col("whole")).select(*join_keys).distinct()
    return conversations.join(proper_prefixes, join_keys, "left_anti").select("conv_id")


def _render_parts(grouped_turns: DataFrame, template: ChatTemplate) -> DataFrame:
    def format_turn(turn: Column) -> Column:
        header = F.concat(
            F.lit(template.opening), template.defused(turn["role"]), F.lit("\n")
        )
        body = F.concat(template.defused(turn["text"]), F.lit(template.closing))
        is_trained = turn["role"] == template.trained_role
        return F.struct(
            header.alias("head"), body.alias("body"), is_trained.alias("is_trained")
        )

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["at"] + F.length(turn["head"])
        end = start + F.length(turn["body"])
        extended_spans = F.array_append(
            acc["ranges"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn["is_trained"], extended_spans).otherwise(acc["ranges"])
        return F.struct((end + 1).alias("at"), spans.alias("ranges"))

    initial_state = F.struct(F.lit(0), F.array()).cast(
        "struct<at: long, ranges: array<struct<start: long, end: long>>>"
    )
    rendered_turns = F.transform(
        "turns", lambda turn: F.concat(turn["head"], turn["body"], F.lit("\n"))
    )
    return grouped_turns.withColumn("turns", F.transform("turns", format_turn)).select(
        *_PART_KEY_COLUMNS,
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join(rendered_turns, "").alias("text"),
        F.aggregate("turns", initial_state, accumulate_spans)["ranges"].alias(
            "trained"
        ),
    )
