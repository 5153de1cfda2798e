"""Automation suggestions based on association rules between events in a home."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthwatt.functions.clock import MINUTE, time_bucket_index
from hearthwatt.operators.itemsets import frequent_itemsets
from hearthwatt.operators.relations import null_safe_join, all_not_null, union_all
from hearthwatt.plans.readings import PRESS_ACTIONS, ROOM_KEYS


def lighting_rules(
    motion_sensor: DataFrame,
    contact_sensors: DataFrame,
    buttons: DataFrame,
    smart_bulbs: DataFrame,
    slot_duration: timedelta = 5 * MINUTE,
    min_slots: int = 10,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Mine per-home association rules whose consequent is a light reporting on or off.

    An event is a type and an area, such as ``motion:hall``. ``slots`` is the support count: the
    number of time slots containing all of ``when_events`` and ``then_event``. ``confidence`` is
    P(then_event | when_events), and ``lift`` is the confidence divided by P(then_event).
    """

    def extract_events(df: DataFrame, event_type: Column) -> DataFrame:
        valid_df = df.filter(
            all_not_null(*ROOM_KEYS, "timestamp") & event_type.isNotNull()
        )
        event = F.concat_ws(":", event_type, "area").alias("event")
        return valid_df.select(
            "home_id",
            time_bucket_index("timestamp", slot_duration).alias("slot"),
            event,
        )

    state = F.lower(F.regexp_extract("state", r"(?i)\A *(on|off) *\z", 1))
    events_df = union_all(
        [
            extract_events(motion_sensor, F.when(F.col("occupancy"), "motion")),
            extract_events(contact_sensors, F.when(~F.col("contact"), "open")),
            extract_events(
                buttons, F.when(F.col("gesture").isin(*PRESS_ACTIONS), "press")
            ),
            extract_events(smart_bulbs, F.when(state != "", state)),
        ]
    )
    transactions_df = events_df.groupBy("home_id", "slot").agg(
        F.collect_set("event").alias("items")
    )
    itemsets_df = frequent_itemsets(transactions_df, ["home_id"], min_slots)

    consequent = F.col("then_event")
    rules_df = itemsets_df.filter(F.size("items") > 1).withColumnRenamed(
        "count", "slots"
    )
    rules_df = rules_df.withColumn("then_event", F.explode("items")).filter(
        consequent.rlike(r"\A(on|off):")
    )
    support_itemsets = {
        "given": F.array_remove("items", consequent),
        "alone": F.array(consequent),
        "all": F.array(),
    }
    for name, items in support_itemsets.items():
        support_df = itemsets_df.toDF("home_id", name, f"{name}_slots")
        rules_df = null_safe_join(
            rules_df.withColumn(name, items), support_df, ["home_id", name]
        )
    confidence = F.col("slots") / F.col("given_slots")
    return rules_df.filter(confidence >= min_confidence).select(
        "home_id",
        F.array_join("given", "|").alias("when_events"),
        "then_event",
        "slots",
        confidence.alias("confidence"),
        (confidence / (F.col("alone_slots") / F.col("all_slots"))).alias("lift"),
    )
