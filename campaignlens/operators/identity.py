"""Identity resolution: tracker ids to member ids and chat union ids, and
chat contacts to their channel tag."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.config import ID_MEMBER, ID_UNION
from campaignlens.sources.workspace import materialize


def identity_lookup(identities: DataFrame, prop_key: str = ID_MEMBER, value_name: str = "value") -> DataFrame:
    """One row per identities row of ``prop_key``: ``gio_id`` and its value.

    A tracker id with several values keeps them all (a key-value table, not a
    map), and repeated rows stay repeated.
    """
    return identities.where(F.col("prop_key") == prop_key).select("gio_id", F.col("prop_value").alias(value_name))


def member_lookup(identities: DataFrame, value_name: str = "crm_member_id") -> DataFrame:
    return identity_lookup(identities, ID_MEMBER, value_name)


def union_lookup(identities: DataFrame, value_name: str = "union_id") -> DataFrame:
    return identity_lookup(identities, ID_UNION, value_name)


def channel_lookup(contact_tags: DataFrame, key_name: str, value_name: str = "latest_wecom_channel_source") -> DataFrame:
    """Every channel row of each chat contact, keyed by ``key_name``."""
    return contact_tags.select(F.col("union_id").alias(key_name), F.col("wecom_channel_source").alias(value_name))


# A tracker id is hot when it holds at least this share of the events being
# resolved; at most 1 / HOT_SHARE ids can qualify.
HOT_SHARE = 0.01
# Largest number of identity rows of hot tracker ids that is broadcast.
HOT_LOOKUP_ROWS = 100_000


def attach_by_tracker(events: DataFrame, lookups: list[DataFrame], key: str = "gio_id") -> DataFrame:
    """Left-join identity lookups to events on the tracker id, splitting off
    hot tracker ids.

    One shared in-store kiosk id can carry a large share of all events; in a
    shuffle join its rows would all land in one task. Events are written
    once to the checkpoint folder, and the ids holding at least ``HOT_SHARE``
    of them (at most 1 / HOT_SHARE ids, so a short list) are found in one
    aggregation. Their events take those ids' identity rows by broadcast
    (when the rows are proven few; the id list filters the lookup scans),
    while all other events use the ordinary shuffle join.
    """
    events = materialize(events)
    plain = reduce(lambda df, lk: df.join(lk, key, "left"), lookups, events)
    total = events.count()
    if total == 0:
        return plain
    threshold = max(2, math.ceil(total * HOT_SHARE))
    max_hot = int(1 / HOT_SHARE)
    heavy = events.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= threshold)
    hot_ids = [r[0] for r in heavy.select(key).limit(max_hot + 1).collect() if r[0] is not None]
    if not hot_ids:
        return plain
    hot_lookups = [lk.where(F.col(key).isin(hot_ids)) for lk in lookups]
    # One bounded count over all hot lookups proves their rows few enough to broadcast.
    hot_rows = reduce(DataFrame.unionByName, [lk.select(F.col(key).alias("__k")) for lk in hot_lookups])
    if hot_rows.limit(HOT_LOOKUP_ROWS + 1).count() > HOT_LOOKUP_ROWS:
        return plain
    is_hot = F.col(key).isin(hot_ids)
    hot_part = reduce(lambda df, lk: df.join(F.broadcast(lk), key, "left"), hot_lookups, events.where(is_hot))
    cold_part = reduce(lambda df, lk: df.join(lk, key, "left"), lookups, events.where(~is_hot | F.col(key).isNull()))
    return hot_part.unionByName(cold_part)
