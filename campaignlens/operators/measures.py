"""Sales measures split by member segment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignlens.functions.columns import net_amount

MEASURES = (
    "sales",
    "mbr_sales",
    "new_mbr_sales",
    "existing_mbr_sales",
    "ttl_member_shopper",
    "pieces",
    "new_mbr_pieces",
    "existing_mbr_pieces",
)


def segment_measures(lines: DataFrame, keys: list[str | Column], is_member: Column, is_new: Column) -> DataFrame:
    """Group order lines by ``keys`` and compute the eight segment measures.

    Members are lines with a member id; new members those attached to the
    sub-campaign's cohort; existing members the rest of the members.
    ``ttl_member_shopper`` is 1 when a line of the group is an effective
    order with a member id; grouped per member it is a 0/1 flag, so it is a
    max of that flag rather than a second, distinct aggregation.
    """
    existing = is_member & ~is_new
    amt, qty = "order_rrp_amt", "sales_qty"

    def pieces(seg: Column) -> Column:
        return F.sum(F.when(seg, F.col(qty)).otherwise(F.lit(0))).cast("bigint")

    effective = F.col("if_eff_order_tag").eqNullSafe(True) & is_member
    return lines.groupBy(*keys).agg(
        net_amount(amt, qty).alias("sales"),
        net_amount(amt, qty, is_member).alias("mbr_sales"),
        net_amount(amt, qty, is_new).alias("new_mbr_sales"),
        net_amount(amt, qty, existing).alias("existing_mbr_sales"),
        F.max(F.when(effective, 1).otherwise(0)).cast("bigint").alias("ttl_member_shopper"),
        pieces(is_member).alias("pieces"),
        pieces(is_new).alias("new_mbr_pieces"),
        pieces(existing).alias("existing_mbr_pieces"),
    )
