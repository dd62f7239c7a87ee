"""Column expressions for loyalty tiers and VIP status."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

# Minimum lifetime spend (inclusive) for each tier and for VIP status.
BASE_TIER = "Bronze"
TIER_THRESHOLDS = {"Silver": 1000, "Gold": 2000, "Platinum": 5000}
VIP_THRESHOLD = 5000


def loyalty_tier(spend: Column, bounds: dict[str, int] = TIER_THRESHOLDS) -> Column:
    """Return the highest tier that `spend` qualifies for, or null if `spend` is null (a customer with no orders)."""
    tier_cases = (
        when(spend >= bounds[tier], tier)
        for tier in sorted(bounds, key=bounds.get, reverse=True)
    )
    return coalesce(*tier_cases, when(spend.isNotNull(), BASE_TIER))


def vip_flag(spend: Column, bound: int = VIP_THRESHOLD) -> Column:
    """Return whether `spend` meets the VIP threshold, or false if it is null."""
    return coalesce(spend >= bound, lit(False))
