"""Threshold labels used by the dimension, the fact and the trend mart.

Each label is a ``when`` chain evaluated inside whole-stage codegen.  The
thresholds are arguments with the default values of the analytics model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Usage tiers: lower bound of usage percent, label; below the last bound is D-Tier.
USAGE_TIERS = ((20, "S-Tier"), (10, "A-Tier"), (5, "B-Tier"), (1, "C-Tier"))
USAGE_TIER_DEFAULT = "D-Tier"

# Meta dominance: lower bound of usage percent, label; below the last bound is Rare.
DOMINANCE_LEVELS = ((30, "Dominant"), (20, "Popular"), (10, "Viable"), (5, "Niche"))
DOMINANCE_DEFAULT = "Rare"

# Stat tiers: lower bound of the stat total, label; below the last bound (or null) is Very Low.
STAT_TIERS = ((600, "Legendary"), (520, "High"), (450, "Medium"), (350, "Low"))
STAT_TIER_DEFAULT = "Very Low"
LEGENDARY_TOTAL = 600

# Generation boundaries: the last entity id of generations 1 to 8; higher ids are generation 9.
GENERATION_LAST_IDS = (151, 251, 386, 493, 649, 721, 809, 905)

# A usage change above this (or below its negative) is Rising (Falling).
TREND_THRESHOLD = 0.5


def _lower_bound_chain(c: Column, levels: Sequence[tuple[float, str]], default: str) -> Column:
    expr = None
    for bound, label in levels:
        cond = c >= F.lit(bound)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default)


def usage_tier(usage: Column, levels: Sequence[tuple[float, str]] = USAGE_TIERS,
               default: str = USAGE_TIER_DEFAULT) -> Column:
    """S-Tier to D-Tier from usage percent."""
    return _lower_bound_chain(usage, levels, default)


def meta_dominance(usage: Column, levels: Sequence[tuple[float, str]] = DOMINANCE_LEVELS,
                   default: str = DOMINANCE_DEFAULT) -> Column:
    """Dominant to Rare from usage percent."""
    return _lower_bound_chain(usage, levels, default)


def stat_tier(total: Column, levels: Sequence[tuple[float, str]] = STAT_TIERS,
              default: str = STAT_TIER_DEFAULT) -> Column:
    """Legendary to Very Low from the stat total; a null total is Very Low."""
    return _lower_bound_chain(total, levels, default)


def generation_bucket(entity_id: Column, last_ids: Sequence[int] = GENERATION_LAST_IDS) -> Column:
    """Generation 1 to len(last_ids)+1 from the entity id."""
    expr = None
    for gen, last in enumerate(last_ids, start=1):
        cond = entity_id <= F.lit(last)
        expr = F.when(cond, gen) if expr is None else expr.when(cond, gen)
    return expr.otherwise(len(last_ids) + 1).cast("int")


def trend_direction(usage_trend: Column, threshold: float = TREND_THRESHOLD) -> Column:
    """Rising above +threshold, Falling below -threshold, else Stable."""
    return (F.when(usage_trend > F.lit(threshold), "Rising")
            .when(usage_trend < F.lit(-threshold), "Falling")
            .otherwise("Stable"))
