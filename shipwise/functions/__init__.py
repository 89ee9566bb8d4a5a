"""Column expressions shared by the models, reports and checks."""

from shipwise.functions.expressions import (
    AFTERNOON,
    BLANK_PATTERN,
    BREAK_EVEN,
    BUDGET,
    DATE_TEXT_FORMAT,
    EARLY,
    EVENING,
    EXACT_SUM_TYPE,
    HIGH_VALUE,
    LATE,
    LATE_NIGHT,
    LOSS,
    LOW_VALUE,
    MID_RANGE,
    MID_VALUE,
    MORNING,
    ON_TIME,
    PREMIUM,
    PROFIT,
    avg_exact,
    blank_to_null,
    count_when,
    customer_value_tier,
    day_of_week,
    days_late,
    delivery_performance,
    order_profitability,
    parse_timestamp,
    percent_half_up,
    product_price_tier,
    sum_exact,
    time_of_day,
    truncate_period,
)

__all__ = [
    "AFTERNOON", "BLANK_PATTERN", "BREAK_EVEN", "BUDGET", "DATE_TEXT_FORMAT", "EARLY",
    "EVENING", "EXACT_SUM_TYPE", "HIGH_VALUE", "LATE", "LATE_NIGHT", "LOSS", "LOW_VALUE",
    "MID_RANGE", "MID_VALUE", "MORNING", "ON_TIME", "PREMIUM", "PROFIT", "avg_exact",
    "blank_to_null", "count_when", "customer_value_tier", "day_of_week", "days_late",
    "delivery_performance", "order_profitability", "parse_timestamp", "percent_half_up",
    "product_price_tier", "sum_exact", "time_of_day", "truncate_period",
]
