"""Column expressions shared by the operators: name keys, labels, rounding, text."""

from usagelens.functions.labels import (
    generation_bucket,
    meta_dominance,
    stat_tier,
    trend_direction,
    usage_tier,
)
from usagelens.functions.names import name_key
from usagelens.functions.numeric import ratio, round_half_away, try_cast
from usagelens.functions.text import strip_text, title_case, url_id

__all__ = [
    "generation_bucket",
    "meta_dominance",
    "name_key",
    "ratio",
    "round_half_away",
    "stat_tier",
    "strip_text",
    "title_case",
    "trend_direction",
    "try_cast",
    "url_id",
    "usage_tier",
]
