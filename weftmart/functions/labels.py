"""Business labels for customer tiers, stock levels and sizes."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

# Minimum lifetime revenue for each customer tier.
TIER_THRESHOLDS = {"Platinum": 100_000, "Gold": 50_000, "Silver": 10_000}
LOWEST_TIER = "Bronze"
TIERS = (*TIER_THRESHOLDS, LOWEST_TIER)

IN_STOCK = "In Stock"
LOW_STOCK = "Low Stock"
OUT_OF_STOCK = "Out of Stock"
STOCK_STATUSES = (IN_STOCK, LOW_STOCK, OUT_OF_STOCK)
LOW_STOCK_BELOW = 5

UNKNOWN_SIZE = "UNKNOWN"


def customer_tier(
    revenue: Column, thresholds: Mapping[str, int] = TIER_THRESHOLDS
) -> Column:
    """Return the highest tier the revenue qualifies for. Null revenue gets the lowest tier."""
    tiers_desc = sorted(thresholds, key=thresholds.get, reverse=True)
    tier_cases = (when(revenue >= thresholds[tier], tier) for tier in tiers_desc)
    return coalesce(*tier_cases, lit(LOWEST_TIER))


def stock_status(level: Column) -> Column:
    """Classify stock: 0 is out of stock; other levels below the limit are low, even if negative."""
    status = when(level == 0, OUT_OF_STOCK).when(level < LOW_STOCK_BELOW, LOW_STOCK)
    return status.otherwise(IN_STOCK)


def size_label(size: Column | str = "size") -> Column:
    """Return the size for reporting, replacing null with ``UNKNOWN_SIZE``."""
    return coalesce(size, lit(UNKNOWN_SIZE))
