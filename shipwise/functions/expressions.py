"""Built-in column expressions: everything here stays in whole-stage codegen.

The label thresholds and category names are those the reports and the data
checks agree on; see the constants below.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that is empty or only white space: (?U) makes \s the Unicode
# White_Space property, so tab and no-break space count too.
BLANK_PATTERN = r"(?U)^\s*$"

# Order and visit times arrive as month/day/year hour:minute. One-letter
# fields accept both "1/5/2018 3:07" and "01/05/2018 03:07".
DATE_TEXT_FORMAT = "M/d/yyyy H:mm"

# Delivery performance labels, by the sign of days late.
LATE, ON_TIME, EARLY = "Late", "On Time", "Early"
# Profitability labels, by the sign of the item's benefit.
LOSS, BREAK_EVEN, PROFIT = "Loss", "Break Even", "Profit"
# Customer value tiers by lifetime sales: >= 1000 high, >= 500 mid, else low.
HIGH_VALUE, MID_VALUE, LOW_VALUE = "High Value", "Mid Value", "Low Value"
# Product price tiers: >= 500 premium, >= 100 mid range, else budget.
PREMIUM, MID_RANGE, BUDGET = "Premium", "Mid Range", "Budget"
# Visit times of day by hour: 0-5, 6-11, 12-17, 18-23.
LATE_NIGHT, MORNING, AFTERNOON, EVENING = "Late Night", "Morning", "Afternoon", "Evening"

# Money and ratios are summed exactly to the millionth so that a sum does
# not depend on the order partitions are combined in.
EXACT_SUM_TYPE = "decimal(18,6)"
EXACT_TOTAL_TYPE = "decimal(38,6)"
MICROS = 1_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """NULL for empty or white-space-only text; other text unchanged."""
    c = _col(c)
    return F.when(~c.rlike(BLANK_PATTERN), c)


def parse_timestamp(c: Column | str) -> Column:
    """Minute-precision zoneless timestamp from month/day/year text."""
    return F.to_timestamp_ntz(_col(c), F.lit(DATE_TEXT_FORMAT))


def truncate_period(ts: Column | str, unit: str) -> Column:
    """First minute of the month or year of a zoneless timestamp."""
    return F.trunc(_col(ts), unit).cast("timestamp_ntz")


def day_of_week(ts: Column | str) -> Column:
    """0 for Sunday through 6 for Saturday."""
    return (F.dayofweek(_col(ts)) - 1).cast("bigint")


def days_late(real: Column | str, scheduled: Column | str) -> Column:
    """Real minus scheduled shipping days; negative is early."""
    return (_col(real) - _col(scheduled)).cast("bigint")


def delivery_performance(days: Column | str) -> Column:
    d = _col(days)
    return F.when(d > 0, F.lit(LATE)).when(d == 0, F.lit(ON_TIME)).when(d < 0, F.lit(EARLY))


def order_profitability(benefit: Column | str) -> Column:
    b = _col(benefit)
    return F.when(b < 0, F.lit(LOSS)).when(b == 0, F.lit(BREAK_EVEN)).otherwise(F.lit(PROFIT))


def customer_value_tier(total_sales: Column | str) -> Column:
    s = _col(total_sales)
    return (F.when(s >= 1000, F.lit(HIGH_VALUE)).when(s >= 500, F.lit(MID_VALUE))
            .otherwise(F.lit(LOW_VALUE)))


def product_price_tier(price: Column | str) -> Column:
    p = _col(price)
    return (F.when(p >= 500, F.lit(PREMIUM)).when(p >= 100, F.lit(MID_RANGE))
            .otherwise(F.lit(BUDGET)))


def time_of_day(hour: Column | str) -> Column:
    h = _col(hour)
    return (F.when(h.between(0, 5), F.lit(LATE_NIGHT))
            .when(h.between(6, 11), F.lit(MORNING))
            .when(h.between(12, 17), F.lit(AFTERNOON))
            .when(h.between(18, 23), F.lit(EVENING)))


def percent_half_up(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator * 100`` rounded half away from zero to 2 places.

    Both are integer counts, so the rounding is done in integer arithmetic:
    ``(20000 |n| + d) div 2d`` is ``round(10000 |n| / d)`` exactly, with no
    binary fraction to miss a tie. NULL when the denominator is 0 or either
    side is NULL.
    """
    n = _col(numerator).cast("bigint")
    d = _col(denominator).cast("bigint")
    magnitude = F.call_function("div", F.abs(n) * 20000 + d, F.when(d != 0, d * 2))
    return (F.signum(n) * magnitude / 100).cast("double")


def _exact_parts(c: Column) -> tuple[Column, Column]:
    # Whole units and millionths of the value, each summed as a 64-bit
    # integer: integer sums are exact in any order and run in generated code.
    # The fraction is in [0, 1), so adding a half and flooring rounds it to
    # the nearest millionth without the slow decimal rounding path.
    whole = F.floor(c)
    micros = F.floor((c - whole) * MICROS + 0.5)
    return F.sum(whole), F.sum(micros)


def _combine(whole_sum: Column, micros_sum: Column) -> Column:
    total = (whole_sum.cast(EXACT_TOTAL_TYPE)
             + micros_sum.cast(EXACT_TOTAL_TYPE) / F.lit(MICROS).cast(EXACT_TOTAL_TYPE))
    return total.cast("double")


def sum_exact(c: Column | str) -> Column:
    """Sum of a money or ratio column to the millionth, independent of partition order.

    Same value as summing ``decimal(18,6)`` casts, at the cost of two long
    sums: the whole-unit sum cannot overflow, and the micro-unit sum only
    beyond nine million million rows in one group.
    """
    whole, micros = _exact_parts(_col(c))
    return _combine(whole, micros)


def avg_exact(c: Column | str) -> Column:
    """Mean as the exact sum over the count of non-NULL values."""
    c = _col(c)
    return F.try_divide(sum_exact(c), F.count(c))


def count_when(condition: Column) -> Column:
    """Rows where the condition holds; 0 when none (NULL counts as false)."""
    return F.count(F.when(condition, F.lit(1)))
