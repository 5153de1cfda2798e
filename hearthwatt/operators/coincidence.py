"""Link members whose events coincide at least twice, avoiding a quadratic join on dense bursts.

Events in sparse time slots are matched with a direct self-join. In dense slots, such as when a
whole building loses power, the number of member pairs would be quadratic. Those events use a second
algorithm, also exact, that finds only enough links to produce the same connected components.

The sparse path pairs an event with its neighbours, the dense path with its member's other events.
Each event takes the path with fewer pairs, so a member stuck in an event loop is joined directly.
"""

from collections.abc import Sequence
from datetime import timedelta
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthwatt.functions.clock import MICROSECOND, time_bucket_index
from hearthwatt.functions.numeric import floor_divide
from hearthwatt.operators.relations import null_safe_join, union_all
from hearthwatt.operators.sequences import with_running_aggregates
from hearthwatt.sources.scratch import Scratch

DENSE_SLOT_THRESHOLD = 512
_POINTS_PER_TASK = 100_000
_SWEEP_BLOCKS_PER_SLOT = 64


def find_coincidence_links(
    events: DataFrame,
    keys: Sequence[str],
    tolerance: timedelta,
    dense_threshold: int = DENSE_SLOT_THRESHOLD,
) -> DataFrame:
    """Find links (``a``, ``b``) between members with at least two pairs of coincident events.

    There are no false positives. Redundant links may be omitted, but connectivity is preserved.

    Args:
        events: rows with non-null ``keys``, ``member`` and ``timestamp`` columns.
        tolerance: maximum time difference between the two events of a pair, inclusive.
        dense_threshold: events with up to this many neighbours always take the sparse path.
            Affects performance only.
    """
    tolerance_us = tolerance // MICROSECOND
    time_us = time_bucket_index("timestamp", MICROSECOND)
    slotted = events.select(
        *keys,
        "member",
        time_us.alias("at"),
        floor_divide(time_us, tolerance_us).alias("slot"),
    )
    candidates, dense_count = Scratch(events.sparkSession, "coincidences").save(
        _filter_candidate_events(
            _select_boundary_events(slotted, keys), keys, dense_threshold
        ),
        counting=F.col("crowded"),
    )
    links = _find_sparse_links(candidates, keys, tolerance_us)
    return (
        links.unionByName(_find_dense_links(candidates, keys, tolerance_us))
        if dense_count
        else links
    )


def _explode_adjacent_slots() -> Column:
    return F.explode(F.sequence(F.col("slot") - 1, F.col("slot") + 1))


def _select_boundary_events(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep each member's first two and last two events per slot; the rest cannot affect a link."""
    slot_window = Window.partitionBy(*keys, "member", "slot").orderBy("at")
    ranked = events.withColumns(
        {
            "rank": F.row_number().over(slot_window),
            "two_on": F.lead("at", 2).over(slot_window),
        }
    )
    return ranked.filter((F.col("rank") <= 2) | F.col("two_on").isNull()).drop("two_on")


def _filter_candidate_events(
    events: DataFrame, keys: Sequence[str], dense_threshold: int
) -> DataFrame:
    """Keep events with another member at most one slot away, flagging dense ones as ``crowded``."""
    slot_stats = (
        events.withColumn("slot", _explode_adjacent_slots())
        .groupBy(*keys, "slot")
        .agg(
            F.count("rank").alias("nearby"),
            (F.min("member") < F.max("member")).alias("mixed"),
        )
    )
    candidates = null_safe_join(
        events, slot_stats.filter("mixed").drop("mixed"), [*keys, "slot"]
    )
    member_counts = candidates.groupBy(*keys, "member").agg(F.count("*").alias("own"))
    is_dense = F.col("nearby") > F.greatest(F.lit(dense_threshold), "own")
    return null_safe_join(candidates, member_counts, [*keys, "member"]).withColumn(
        "crowded", is_dense
    )


def _find_sparse_links(
    events: DataFrame, keys: Sequence[str], tolerance_us: int
) -> DataFrame:
    """Find links with a self-join, using the pairs in which at least one event is sparse."""
    others = events.select(
        *keys, "slot", F.struct("member", "at", "crowded").alias("other")
    )
    member = F.col("member")
    other_member = F.col("other.member")
    is_canonical_pair = (member < other_member) | (
        F.col("other.crowded") & (member > other_member)
    )
    return (
        events.filter(~F.col("crowded"))
        .withColumn("slot", _explode_adjacent_slots())
        .join(others, [*keys, "slot"])
        .filter(
            is_canonical_pair & (F.abs(F.col("at") - F.col("other.at")) <= tolerance_us)
        )
        .groupBy(
            *keys,
            F.least(member, other_member).alias("a"),
            F.greatest(member, other_member).alias("b"),
        )
        .count()
        .filter(F.col("count") >= 2)
        .drop("count")
    )


def _find_dense_links(
    events: DataFrame, keys: Sequence[str], tolerance_us: int
) -> DataFrame:
    """Find links that depend on a pair of dense events, using a sweep line over a grid.

    A dense event at ``x`` and any event of the same member at ``y`` form a point. Two members are
    linked if they have points within tolerance on both axes, and at least one of those points
    represents two distinct events. All such points in a grid cell are linked, so each point only
    needs one match in each cell of its 3x3 neighbourhood. A sweep along ``x`` that tracks the
    nearest ``y`` finds that match.
    """
    time_us = F.col("at")
    event_id = F.struct("slot", "rank")
    # Salt the ys of members with very many points to spread the join over several tasks.
    member_keys = [*keys, "member"]
    num_salts = F.ceil(F.sum("own") / _POINTS_PER_TASK).alias("parts")
    events = null_safe_join(
        events,
        events.filter("crowded").groupBy(*member_keys).agg(num_salts),
        member_keys,
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    salt = F.pmod(F.xxhash64(event_id), F.col("parts")).alias("part")
    xs = events.filter("crowded").select(
        *member_keys, time_us.alias("x"), event_id.alias("i"), all_salts
    )
    ys = events.select(*member_keys, time_us.alias("y"), event_id.alias("j"), salt)
    directions = [
        F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
        for dx, dy in product((-1, 0, 1), repeat=2)
    ]
    points = xs.join(ys, [*member_keys, "part"]).select(
        "*", F.inline(F.array(*directions))
    )

    x = F.col("x")
    y = F.col("y")
    dx = F.col("dx")
    dy = F.col("dy")
    cell_x = floor_divide(x, tolerance_us)
    cell_y = floor_divide(y, tolerance_us)
    sweep_keys = [*keys, "column", "row", "dx", "dy"]
    candidates = points.filter(F.col("i") != F.col("j")).withColumns(
        {
            "column": cell_x,
            "row": cell_y,
            "along": dx * x,
            "offer": F.struct((dy * y).alias("across"), "member"),
        }
    )
    probes = points.withColumns(
        {"column": cell_x + dx, "row": cell_y + dy, "along": dx * x + tolerance_us}
    )

    sweep_points = (
        union_all([candidates, probes])
        .groupBy(*sweep_keys, "along")
        .agg(F.min("offer").alias("offer"))
    )
    block = floor_divide(F.col("along"), max(1, tolerance_us // _SWEEP_BLOCKS_PER_SLOT))
    nearest = with_running_aggregates(
        sweep_points, sweep_keys, {"nearest": (F.min, F.col("offer"))}, "along", block
    )
    return (
        probes.join(nearest, [*sweep_keys, "along"])
        .filter(F.col("nearest.across") <= dy * y + tolerance_us)
        .select(*keys, F.col("member").alias("a"), F.col("nearest.member").alias("b"))
    )
