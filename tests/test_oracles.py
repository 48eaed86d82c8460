"""Each query with result SQL gives the same rows on Spark as the SQL gives on DuckDB."""

from __future__ import annotations

import pytest

from tests.compare import compare
from usagelens import jobs
from usagelens.operators import entities, marts, metrics, model, quality, usage

ORACLES = {
    "clean_entities": (jobs.clean_entities, entities.CLEAN_ENTITIES_SQL),
    "pivot_stats": (jobs.pivot_stats, entities.PIVOT_STATS_SQL),
    "entity_stat_profile": (jobs.entity_stat_profile, entities.ENTITY_STAT_PROFILE_SQL),
    "entity_type_slots": (jobs.entity_type_slots, entities.ENTITY_TYPE_SLOTS_SQL),
    "entity_dimension": (jobs.entity_dimension, entities.ENTITY_DIMENSION_SQL),
    "top_total_stats": (jobs.top_total_stats, entities.TOP_TOTAL_STATS_SQL),
    "normalize_names": (jobs.normalize_names, usage.NORMALIZE_NAMES_SQL),
    "name_key_collisions": (jobs.name_key_collisions, usage.NAME_KEY_COLLISIONS_SQL),
    "clean_usage": (jobs.clean_usage, usage.CLEAN_USAGE_SQL),
    "usage_fact": (jobs.usage_fact, usage.USAGE_FACT_SQL),
    "matched_usage": (jobs.matched_usage, usage.MATCHED_USAGE_SQL),
    "usage_with_types": (jobs.usage_with_types, usage.USAGE_WITH_TYPES_SQL),
    "type_effectiveness": (jobs.type_effectiveness, marts.TYPE_EFFECTIVENESS_SQL),
    "monthly_top_usage": (jobs.monthly_top_usage, marts.MONTHLY_TOP_USAGE_SQL),
    "meta_trends": (jobs.meta_trends, marts.META_TRENDS_SQL),
    "top_types": (jobs.top_types, marts.TOP_TYPES_SQL),
    "dimension_summary": (jobs.dimension_summary, metrics.DIMENSION_SUMMARY_SQL),
    "fact_summary": (jobs.fact_summary, metrics.FACT_SUMMARY_SQL),
    "top_viability": (jobs.top_viability, metrics.TOP_VIABILITY_SQL),
    "top_usage": (jobs.top_usage, metrics.TOP_USAGE_SQL),
    "usage_distribution": (jobs.usage_distribution, metrics.USAGE_DISTRIBUTION_SQL),
    "diversity_score": (jobs.diversity_score, metrics.DIVERSITY_SCORE_SQL),
    "top_type_mix": (jobs.top_type_mix, metrics.TOP_TYPE_MIX_SQL),
    "type_coverage": (jobs.type_coverage, metrics.TYPE_COVERAGE_SQL),
    "usage_histogram": (jobs.usage_histogram, metrics.USAGE_HISTOGRAM_SQL),
    "viability_histogram": (jobs.viability_histogram, metrics.VIABILITY_HISTOGRAM_SQL),
    "stats_usage_correlation": (jobs.stats_usage_correlation, metrics.STATS_USAGE_CORRELATION_SQL),
    "trend_direction_share": (jobs.trend_direction_share, metrics.TREND_DIRECTION_SHARE_SQL),
    "centralization": (jobs.centralization, metrics.CENTRALIZATION_SQL),
    "table_counts": (jobs.table_counts, metrics.TABLE_COUNTS_SQL),
    "usage_inventory": (jobs.usage_inventory, metrics.USAGE_INVENTORY_SQL),
    "entity_profile": (jobs.entity_profile, metrics.ENTITY_PROFILE_SQL),
    "type_distribution": (jobs.type_distribution, metrics.TYPE_DISTRIBUTION_SQL),
    "daily_summary": (jobs.daily_summary, metrics.DAILY_SUMMARY_SQL),
    "format_distribution": (jobs.format_distribution, metrics.FORMAT_DISTRIBUTION_SQL),
    "rank_leaderboard": (jobs.rank_leaderboard, metrics.RANK_LEADERBOARD_SQL),
    "viable_share": (jobs.viable_share, metrics.VIABLE_SHARE_SQL),
    "completeness_gate": (jobs.completeness_gate, quality.COMPLETENESS_GATE_SQL),
    "blank_name_gate": (jobs.blank_name_gate, quality.BLANK_NAME_GATE_SQL),
    "usage_gate": (jobs.usage_gate, quality.USAGE_GATE_SQL),
    "freshness": (jobs.freshness, quality.FRESHNESS_SQL),
    "training_set": (jobs.training_set, model.TRAINING_SET_SQL),
    "constraint_violations": (jobs.constraint_violations, quality.CONSTRAINT_VIOLATIONS_SQL),
    "type_codes": (jobs.type_codes, model.TYPE_CODES_SQL),
}

# Values the two engines compute in a different but equally valid order of
# floating-point operations (sample deviations, correlations, histogram
# means) agree to this relative tolerance.
LOOSE = {"usage_distribution", "stats_usage_correlation", "usage_histogram", "viability_histogram"}


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_matches_oracle(spark, data_dir, name, sample):
    job, sql = ORACLES[name]
    root = f"{data_dir}/{sample}"
    rel = 1e-7 if name in LOOSE else 1e-9
    compare(job(spark, root), sql, root, rel=rel)
