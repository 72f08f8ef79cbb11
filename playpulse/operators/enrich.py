"""Enrichment: attach user and content attributes and the subscription status
each event had when it happened."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playpulse.operators.joins import broadcast_if_small
from playpulse.schemas import ENRICHED_COLUMNS


def subscription_status(occurred_at: Column, trial_start: Column, trial_end: Column,
                        sub_start: Column, sub_expire: Column) -> Column:
    """The first rule that holds, in this order:

    subscribed  inside [subscription start, expiry] (a null expiry never matches)
    trial       inside [trial start, trial end]
    free        before the trial starts, or never trialled (also unknown users)
    lapsed      anything else
    """
    return (F.when(sub_start.isNotNull() & occurred_at.between(sub_start, sub_expire), F.lit("subscribed"))
            .when(occurred_at.between(trial_start, trial_end), F.lit("trial"))
            .when(occurred_at < trial_start, F.lit("free"))
            .when(trial_start.isNull(), F.lit("free"))
            .otherwise(F.lit("lapsed")))


def enrich_events(events: DataFrame, users: DataFrame, activities: DataFrame,
                  activity_broadcast_rows: int = 2_000_000, carry: tuple[str, ...] = ()) -> DataFrame:
    """Left-join staged events to staged users and activities, then add status and date.

    Unmatched events stay; a repeated dimension key repeats the event. Users
    grow with the event volume, so that join is a shuffle join that adaptive
    execution may turn into a broadcast, and whose partition holding a hot
    account it splits. Events without a user are spread by event id rather
    than gathered under one null key. The activity catalog is broadcast only
    after its size is checked. `carry`
    event columns are passed through after the enriched ones.
    """
    u = users.select(F.col("user_id").alias("__user_key"), "country_code", "trial_start_at", "trial_end_at",
                     "subscription_start_at", "subscription_expire_at")
    a = broadcast_if_small(
        activities.select("activity_id", "activity_name", "activity_type", "activity_subtype"),
        activity_broadcast_rows)
    e = events.select("event_id", "user_id", "activity_id", "occurred_at", "duration_seconds",
                      "completed_flag", "os_name", "os_version", "app_version", "collection_id", *carry)
    # A null user_id matches nothing, but as a join key every such row would
    # hash to one partition. They get a stand-in key spread by event id and a
    # condition that keeps them from matching, so they stay whole and spread.
    e = (e.withColumn("__user_key", F.coalesce(F.col("user_id"), F.col("event_id")))
         .withColumn("__no_user", F.col("user_id").isNull()))
    joined = (e.join(u, on=[e["__user_key"] == u["__user_key"], ~e["__no_user"]], how="left")
              .drop(u["__user_key"]).drop(e["__user_key"]).drop("__no_user")
              .join(a, on="activity_id", how="left"))
    status = subscription_status(F.col("occurred_at"), F.col("trial_start_at"), F.col("trial_end_at"),
                                 F.col("subscription_start_at"), F.col("subscription_expire_at"))
    return (joined
            .withColumn("subscription_status", status)
            .withColumn("date", F.to_date("occurred_at"))
            .select(*ENRICHED_COLUMNS, *carry))
