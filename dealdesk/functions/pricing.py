"""Business rules for discounts, status-to-outcome mapping and deal valuation."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealdesk.functions.numeric import clip, is_finite, round_half_even
from dealdesk.functions.text import PADDING

LOST, PENDING, WON = 0, 1, 2

# Order statuses that map to each outcome class.
OUTCOME_STATUSES = {
    WON: ("shipped", "resolved"),
    PENDING: ("on hold", "in progress"),
    LOST: ("cancelled", "disputed"),
}

# Discount percentages outside this range are outliers and are clipped before modeling.
DISCOUNT_CLIP_RANGE = (-10.0, 50.0)

# Value of a pending deal as a fraction of its size.
PENDING_VALUE = 0.4


def discount_pct(msrp: Column, price: Column) -> Column:
    """Compute the discount as a percentage of list price: negative for a markup, null if the list price is 0."""
    return F.try_divide(msrp - price, msrp) * 100.0


def discount_pct_rounded(msrp: Column, price: Column) -> Column:
    """Return the discount percentage rounded to two decimals for reporting, or 0 if it is undefined."""
    is_defined = is_finite(msrp) & is_finite(price) & (msrp != 0)
    return F.when(is_defined, round_half_even(discount_pct(msrp, price), 2)).otherwise(
        0.0
    )


def clip_discount(discount: Column) -> Column:
    """Clip the discount to ``DISCOUNT_CLIP_RANGE``."""
    return clip(discount, *DISCOUNT_CLIP_RANGE)


def discount_outlier_flag(discount: Column) -> Column:
    """Return 1 if the discount is strictly outside ``DISCOUNT_CLIP_RANGE``, else 0."""
    return flag(~discount.between(*DISCOUNT_CLIP_RANGE))


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def status_class(status: Column) -> Column:
    """Map a status to its outcome class, ignoring case, padding and hyphenation. Unknown statuses map to null."""
    exact_matches, regex_matches = [], []
    for outcome, names in OUTCOME_STATUSES.items():
        pattern = "|".join(name.replace(" ", "[ -]") for name in names)
        exact_matches.append(
            F.when(status.isin([name.title() for name in names]), outcome)
        )
        regex_matches.append(
            F.when(status.rlike(rf"\A{PADDING}(?i:{pattern}){PADDING}\z"), outcome)
        )
    # Nearly all statuses are in title case, so coalesce short-circuits before the slower regexes.
    return F.coalesce(*exact_matches, *regex_matches)


def closed_flag(outcome: Column) -> Column:
    """Return 1 if the outcome class is ``WON``, else 0."""
    return flag(outcome == WON)


def cyclic_encode(position: Column, period: int = 12) -> tuple[Column, Column]:
    """Encode a cyclical feature as sine and cosine so that, for example, December is adjacent to January."""
    angle = math.tau * position / period
    return F.sin(angle), F.cos(angle)


def size_bucket(size: Column, small_max: Column, medium_max: Column) -> Column:
    """Bucket a size as Small, Medium or Large using inclusive upper bounds."""
    return (
        F.when(size <= small_max, "Small")
        .when(size <= medium_max, "Medium")
        .otherwise("Large")
    )


def expected_revenue(list_revenue: Column, discount: Column, p_close: Column) -> Column:
    """Compute the discounted revenue weighted by the probability of closing."""
    return list_revenue * (1.0 - discount / 100.0) * p_close


def expected_value_fraction(
    p_won: Column, p_pending: Column, pending_value: float = PENDING_VALUE
) -> Column:
    """Compute a deal's expected value as a fraction of its size."""
    return p_won + pending_value * p_pending


def expected_profit(
    p_won: Column, p_pending: Column, size: Column, pending_value: float = PENDING_VALUE
) -> Column:
    """Compute the deal size weighted by its outcome probabilities. Costs are not deducted."""
    return expected_value_fraction(p_won, p_pending, pending_value) * size


def profit_margin(profit: Column, size: Column) -> Column:
    """Return expected profit as a percentage of deal size, or null if the size is 0."""
    return F.try_divide(profit, size) * 100.0
