"""Purchase rules: card masking, totals and reward points."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MASK_PREFIX = "xxxx-xxxx-xxxx-"
MASK_SHORT = "xxx"
INT_MAX = 2147483647
INT_MIN = -2147483648


def mask_card(number: Column) -> Column:
    """Mask a card number, keeping only its fourth dash-separated group.

    Split on '-' after dropping trailing empty groups; fewer than four groups
    (or no number) gives 'xxx', else 'xxxx-xxxx-xxxx-' and the whole fourth
    group.  Inner empty groups count: '1111-2222--4444' keeps '4444'.
    """
    parts = F.split(F.regexp_replace(number, r"-+\z", ""), "-")
    return F.coalesce(F.concat(F.lit(MASK_PREFIX), F.get(parts, 3)), F.lit(MASK_SHORT))


def purchase_total(price: Column, quantity: Column) -> Column:
    """Amount spent: unit price times quantity, as a double."""
    return price.cast("double") * quantity.cast("double")


def truncate_to_int(amount: Column) -> Column:
    """Truncate toward zero, saturating at the 32-bit integer range; null stays null."""
    clamped = F.least(F.greatest(amount, F.lit(float(INT_MIN))), F.lit(float(INT_MAX)))
    return F.when(amount.isNotNull(), clamped.cast("int"))


def reward_points(price: Column, quantity: Column) -> Column:
    """Reward points of a purchase: its total truncated toward zero."""
    return truncate_to_int(purchase_total(price, quantity))


def route_department(department: Column, routes: dict[str, str], ignore_case: bool) -> Column:
    """Name of the first route whose department matches, else null.

    Matching is exact (optionally ignoring case); blanks are not trimmed.
    """
    expr = None
    for route, name in routes.items():
        test = (F.lower(department) == F.lower(F.lit(name))) if ignore_case else (department == name)
        expr = F.when(test, F.lit(route)) if expr is None else expr.when(test, F.lit(route))
    return expr
