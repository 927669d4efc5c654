"""Column expressions shared by the jobs; all run inside Spark's generated code."""

from campaignlens.functions.columns import (
    add_audit_columns,
    code_eq,
    in_window,
    json_fields,
    json_object,
    member_id,
    net_amount,
    typed_null,
    utc_day,
    utc_day_of_epoch,
    utc_midnight,
)

__all__ = [
    "add_audit_columns",
    "code_eq",
    "in_window",
    "json_fields",
    "json_object",
    "member_id",
    "net_amount",
    "typed_null",
    "utc_day",
    "utc_day_of_epoch",
    "utc_midnight",
]
