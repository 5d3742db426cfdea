"""Column expressions shared by the loaders, checks and marts.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so it stays inside whole-stage code generation.
"""

from doorstep.functions.columns import (
    SERVICE_SIDE_REASONS,
    address_part,
    apply_percent,
    calendar_parts,
    delivery_city,
    exact_money,
    first_of_month,
    is_readable_time,
    nan_to_null,
    net_quantity,
    parse_event_time,
    percent_factor,
    replacement_id,
    round_half_up,
    safe_money_ratio,
    to_day,
    to_midnight,
    typed_decimal,
    typed_id,
    wall_clock,
    week_in_month,
    zero_if_null,
)

__all__ = [
    "SERVICE_SIDE_REASONS",
    "address_part",
    "apply_percent",
    "calendar_parts",
    "delivery_city",
    "exact_money",
    "first_of_month",
    "is_readable_time",
    "nan_to_null",
    "net_quantity",
    "parse_event_time",
    "percent_factor",
    "replacement_id",
    "round_half_up",
    "safe_money_ratio",
    "to_day",
    "to_midnight",
    "typed_decimal",
    "typed_id",
    "wall_clock",
    "week_in_month",
    "zero_if_null",
]
