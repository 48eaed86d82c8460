"""Runnable jobs: each takes a SparkSession and a warehouse folder and returns a DataFrame.

These are the entry points a scheduler or a notebook calls.  They read the
tables of one warehouse folder (``{folder}/{table}.parquet``) with declared
schemas and compose the operators; the returned DataFrame is lazy, so the
caller decides whether to collect, count or write it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.operators import entities as ent
from usagelens.operators import (
    cube,
    evolution,
    history,
    insights,
    links,
    loads,
    marts,
    metrics,
    model,
    moves,
    quality,
    reconcile,
    tiers,
)
from usagelens.operators import usage as use
from usagelens.plans import audit, collect, dashboard, refresh
from usagelens.session import shared_dir, work_dir
from usagelens.sources import docs, index, reports
from usagelens.sources.sinks import export_csv, read_written, write_table, written
from usagelens.sources.tables import Warehouse, table_glob
from usagelens.streaming import entities as stream_entities
from usagelens.streaming import usage as stream_usage

# Fixed analysis time used when a job is run without one, so reruns agree.
DEFAULT_AS_OF = dt.datetime(2026, 2, 1, 0, 0, 0)


class Model:
    """The dimension, the fact and the marts of one warehouse, built lazily once."""

    def __init__(self, spark: SparkSession, root: str):
        self.wh = Warehouse(spark, root)
        self._dim = None
        self._clean = None
        self._pairs = None

    @property
    def dim(self) -> DataFrame:
        if self._dim is None:
            wh = self.wh
            self._dim = ent.entity_dimension(wh.entities, wh.entity_types, wh.entity_stats)
        return self._dim

    @property
    def clean(self) -> DataFrame:
        if self._clean is None:
            self._clean = use.clean_usage(self.wh.usage_stats)
        return self._clean

    @property
    def pairs(self) -> DataFrame:
        if self._pairs is None:
            self._pairs = use.usage_pairs(self.clean, self.dim)
        return self._pairs

    @property
    def fact(self) -> DataFrame:
        return use.fact_from_pairs(self.pairs)

    @property
    def matched(self) -> DataFrame:
        return use.matched_usage_from_pairs(self.pairs)

    @property
    def with_types(self) -> DataFrame:
        return use.usage_with_types(self.fact, self.dim)

    @property
    def effectiveness(self) -> DataFrame:
        return marts.type_effectiveness(self.matched)

    @property
    def monthly(self) -> DataFrame:
        return marts.monthly_top_usage(self.fact)

    @property
    def trends(self) -> DataFrame:
        return marts.meta_trends(self.monthly)


# -- names and cleaning -------------------------------------------------------

def normalize_names(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return use.normalize_names(wh.entities, wh.usage_stats)


def name_key_collisions(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return use.name_key_collisions(wh.entities, wh.usage_stats)


def clean_entities(spark: SparkSession, root: str) -> DataFrame:
    return ent.clean_entities(Warehouse(spark, root).entities)


def pivot_stats(spark: SparkSession, root: str) -> DataFrame:
    return ent.pivot_stats(Warehouse(spark, root).entity_stats)


def entity_stat_profile(spark: SparkSession, root: str) -> DataFrame:
    return ent.entity_stat_profile(Warehouse(spark, root).entity_stats)


def entity_type_slots(spark: SparkSession, root: str) -> DataFrame:
    return ent.entity_type_slots(Warehouse(spark, root).entity_types)


def clean_usage(spark: SparkSession, root: str) -> DataFrame:
    return use.clean_usage(Warehouse(spark, root).usage_stats)


def top_total_stats(spark: SparkSession, root: str) -> DataFrame:
    return ent.top_total_stats(Warehouse(spark, root).entity_stats)


# -- dimension, fact and marts ------------------------------------------------

def entity_dimension(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return written(Model(spark, root).dim, out_dir or work_dir(spark, "entity_dimension"), "entity_dim")


def usage_fact(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return written(Model(spark, root).fact, out_dir or work_dir(spark, "usage_fact"), "usage_facts")


def matched_usage(spark: SparkSession, root: str) -> DataFrame:
    return Model(spark, root).matched


def usage_with_types(spark: SparkSession, root: str) -> DataFrame:
    return Model(spark, root).with_types


def type_effectiveness(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return written(Model(spark, root).effectiveness, out_dir or work_dir(spark, "type_effectiveness"), "type_effectiveness")


def monthly_top_usage(spark: SparkSession, root: str) -> DataFrame:
    return Model(spark, root).monthly


def meta_trends(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return written(Model(spark, root).trends, out_dir or work_dir(spark, "meta_trends"), "meta_trends")


def top_types(spark: SparkSession, root: str) -> DataFrame:
    return marts.top_types(Model(spark, root).effectiveness)


# -- summaries and distributions ----------------------------------------------

def dimension_summary(spark: SparkSession, root: str) -> DataFrame:
    return metrics.dimension_summary(Model(spark, root).dim)


def fact_summary(spark: SparkSession, root: str) -> DataFrame:
    return metrics.fact_summary(Model(spark, root).fact)


def top_viability(spark: SparkSession, root: str) -> DataFrame:
    return metrics.top_viability(Model(spark, root).fact)


def top_usage(spark: SparkSession, root: str) -> DataFrame:
    return metrics.top_usage(Model(spark, root).fact)


def usage_distribution(spark: SparkSession, root: str) -> DataFrame:
    return metrics.usage_distribution(Model(spark, root).fact)


def approx_usage_distribution(spark: SparkSession, root: str) -> DataFrame:
    return metrics.usage_distribution(Model(spark, root).fact, approximate=True)


def diversity_score(spark: SparkSession, root: str) -> DataFrame:
    return metrics.diversity_score(Model(spark, root).fact)


def top_type_mix(spark: SparkSession, root: str) -> DataFrame:
    return metrics.top_type_mix(Model(spark, root).with_types)


def type_coverage(spark: SparkSession, root: str) -> DataFrame:
    m = Model(spark, root)
    return metrics.type_coverage(m.with_types, m.dim)


def usage_histogram(spark: SparkSession, root: str) -> DataFrame:
    return metrics.histogram(Model(spark, root).fact, "usage_percentage", 30)


def viability_histogram(spark: SparkSession, root: str) -> DataFrame:
    return metrics.histogram(Model(spark, root).fact, "viability_score", 20)


def stats_usage_correlation(spark: SparkSession, root: str) -> DataFrame:
    return metrics.stats_usage_correlation(Model(spark, root).matched)


def trend_direction_share(spark: SparkSession, root: str) -> DataFrame:
    return metrics.trend_direction_share(Model(spark, root).trends)


def centralization(spark: SparkSession, root: str) -> DataFrame:
    return metrics.centralization(Model(spark, root).fact)


def dashboard_kpis(spark: SparkSession, root: str, analysis_date: dt.date | None = None,
                   out_dir: str | None = None) -> DataFrame:
    m, out = Model(spark, root), out_dir or work_dir(spark, "dashboard_kpis")
    kpis = written(metrics.dashboard_kpis(m.fact, m.effectiveness, analysis_date or DEFAULT_AS_OF.date()),
                   out, "dashboard_kpis")
    export_csv(kpis, out, "dashboard_kpis.csv")
    return kpis


def usage_cube(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or work_dir(spark, "usage_cube")
    matched = Model(spark, root).pairs.where("entity_id is not null").select(
        "format", "month_year", F.col("dim_generation").alias("generation"), "primary_type", "entity_id", "usage_percentage")
    levels = written(cube.usage_cube(written(matched, out, "matched_usage")), out, "usage_cube")
    export_csv(levels, out, "usage_cube_dashboard.csv")
    return levels


# -- raw-table reports --------------------------------------------------------

def table_counts(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    names = ("entities", "entity_types", "entity_stats", "entity_abilities", "usage_stats")
    return metrics.table_counts({n: wh.table(n) for n in names})


def usage_inventory(spark: SparkSession, root: str) -> DataFrame:
    return metrics.usage_inventory(Warehouse(spark, root).usage_stats)


def entity_profile(spark: SparkSession, root: str) -> DataFrame:
    return metrics.entity_profile(Warehouse(spark, root).entities)


def type_distribution(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return written(metrics.type_distribution(Warehouse(spark, root).entity_types),
                   out_dir or work_dir(spark, "type_distribution"), "type_analysis").orderBy("position")


def daily_summary(spark: SparkSession, root: str, run_date: dt.date | None = None) -> DataFrame:
    wh = Warehouse(spark, root)
    return metrics.daily_summary(wh.entities, wh.entity_types, run_date or DEFAULT_AS_OF.date())


def format_distribution(spark: SparkSession, root: str) -> DataFrame:
    return metrics.format_distribution(Warehouse(spark, root).usage_stats)


def rank_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return metrics.rank_leaderboard(Warehouse(spark, root).usage_stats)


def viable_share(spark: SparkSession, root: str) -> DataFrame:
    return metrics.viable_share(Warehouse(spark, root).usage_stats)


def usage_digest(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    usage = Warehouse(spark, root).usage_stats
    return insights.usage_digest(metrics.rank_leaderboard(usage, 10, 10), metrics.format_distribution(usage),
                                 usage, as_of or DEFAULT_AS_OF)


# -- landed files and keyed loads ---------------------------------------------

def decode_entity_docs(spark: SparkSession, root: str) -> DataFrame:
    return docs.decode_entity_docs(Warehouse(spark, root).entity_docs)


def quarantine_entity_docs(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return written(docs.quarantine_entity_docs(Warehouse(spark, root).entity_docs),
                   out_dir or work_dir(spark, "quarantine_entity_docs"), "entity_docs_quarantine")


def _winners(spark: SparkSession, root: str) -> DataFrame:
    return docs.winning_docs(Warehouse(spark, root).entity_docs)


def shred_entities(spark: SparkSession, root: str) -> DataFrame:
    return docs.shred_entities(_winners(spark, root))


def shred_types(spark: SparkSession, root: str) -> DataFrame:
    return docs.shred_types(_winners(spark, root))


def shred_stats(spark: SparkSession, root: str) -> DataFrame:
    return docs.shred_stats(_winners(spark, root))


def shred_abilities(spark: SparkSession, root: str) -> DataFrame:
    return docs.shred_abilities(_winners(spark, root))


def upsert_entities(spark: SparkSession, root: str, as_of: dt.datetime | None = None,
                    out_dir: str | None = None) -> DataFrame:
    wh = Warehouse(spark, root)
    header = docs.shred_entities(docs.winning_docs(wh.entity_docs))
    return written(loads.merge_entities(wh.entities, header, as_of or DEFAULT_AS_OF),
                   out_dir or work_dir(spark, "upsert_entities"), "entities")


def replace_children(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the type, stat and ability rows as they stand after a load; returns the type rows."""
    wh, out = Warehouse(spark, root), out_dir or work_dir(spark, "replace_children")
    winners = written(docs.winning_docs(wh.entity_docs), out, "winning_docs")
    loaded = docs.shred_entities(winners)
    for name, shred in (("entity_stats", docs.shred_stats), ("entity_abilities", docs.shred_abilities)):
        write_table(loads.replace_children(wh.table(name), loaded, shred(winners)), out, name)
    return written(loads.replace_children(wh.entity_types, loaded, docs.shred_types(winners)), out, "entity_types")


def parse_usage_reports(spark: SparkSession, root: str) -> DataFrame:
    return reports.parse_usage_reports(Warehouse(spark, root).usage_reports)


def quarantine_usage_reports(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return written(loads.quarantine_usage_reports(Warehouse(spark, root).usage_reports),
                   out_dir or work_dir(spark, "quarantine_usage_reports"), "usage_reports_quarantine")


def upsert_usage(spark: SparkSession, root: str, out_dir: str | None = None,
                 as_of: dt.datetime | None = None) -> DataFrame:
    wh = Warehouse(spark, root)
    return stream_usage.merge_reports(spark, wh.usage_reports, wh.usage_stats,
                                      out_dir or work_dir(spark, "upsert_usage"), as_of or DEFAULT_AS_OF)


def assign_usage_ids(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    wh, out = Warehouse(spark, root), work_dir(spark, "assign_usage_ids")
    write_table(reports.explode_rows(wh.usage_reports), out, "rows")
    return loads.assign_usage_ids(wh.usage_stats, wh.usage_reports, as_of or DEFAULT_AS_OF,
                                  read_written(spark, out, "rows"))


def discover_periods(spark: SparkSession, root: str) -> DataFrame:
    return index.discover_periods(Warehouse(spark, root).index_pages)


def ingest_manifest(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return index.ingest_manifest(wh.index_pages, wh.usage_reports)


def reconcile_usage(spark: SparkSession, root: str) -> DataFrame:
    wh, out = Warehouse(spark, root), work_dir(spark, "reconcile_usage")
    write_table(reports.explode_rows(wh.usage_reports), out, "rows")
    rows = read_written(spark, out, "rows")
    write_table(loads.report_versions(wh.usage_reports, rows), out, "versions")
    return reconcile.reconcile_usage(wh.usage_reports, rows, read_written(spark, out, "versions"), wh.usage_stats)


def entity_history(spark: SparkSession, root: str) -> DataFrame:
    return history.entity_history(Warehouse(spark, root).entity_docs)


def move_combinations(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    wh, out = Warehouse(spark, root), out_dir or work_dir(spark, "move_combinations")
    write_table(moves.winning_moves(wh.entity_docs), out, "winning_moves")
    winners = read_written(spark, out, "winning_moves")
    write_table(moves.entity_moves(winners), out, "entity_moves")
    return moves.move_combinations(winners, use.clean_usage(wh.usage_stats))


def link_usage_names(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    wh, out = Warehouse(spark, root), out_dir or work_dir(spark, "link_usage_names")
    write_table(links.link_usage_names(wh.entities, wh.usage_stats), out, "usage_name_links")
    return read_written(spark, out, "usage_name_links")


def meta_evolution(spark: SparkSession, root: str) -> DataFrame:
    return evolution.meta_evolution(use.clean_usage(Warehouse(spark, root).usage_stats))


def tier_performance(spark: SparkSession, root: str) -> DataFrame:
    return tiers.tier_performance(use.clean_usage(Warehouse(spark, root).usage_stats))


# -- quality ------------------------------------------------------------------

def completeness_gate(spark: SparkSession, root: str) -> DataFrame:
    return quality.completeness_gate(Warehouse(spark, root).entities)


def blank_name_gate(spark: SparkSession, root: str) -> DataFrame:
    return quality.blank_name_gate(Warehouse(spark, root).entities)


def usage_gate(spark: SparkSession, root: str) -> DataFrame:
    return quality.usage_gate(Warehouse(spark, root).usage_stats)


def freshness(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    return quality.freshness(Warehouse(spark, root).usage_stats, as_of or DEFAULT_AS_OF)


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return quality.constraint_violations(wh.entities, wh.entity_types, wh.entity_stats,
                                         wh.entity_abilities, wh.usage_stats)


# -- usage model --------------------------------------------------------------

def training_set(spark: SparkSession, root: str) -> DataFrame:
    m = Model(spark, root)
    return model.training_set(m.fact, m.dim)


def type_codes(spark: SparkSession, root: str) -> DataFrame:
    return model.type_codes(training_set(spark, root))


def model_features(spark: SparkSession, root: str) -> DataFrame:
    return model.model_features(training_set(spark, root))


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    return model.train_test_split(training_set(spark, root))


def model_fallback(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Whether the usage model can be fitted; if not, the top usage and its distribution are written in its place."""
    m, out = Model(spark, root), out_dir or work_dir(spark, "model_fallback")
    fact = written(m.fact, out, "usage_facts")
    decision = written(model.model_fallback(model.training_set(fact, m.dim), fact), out, "model_fallback")
    if decision.first()["mode"] == "limited":
        write_table(metrics.top_usage(fact), out, "top_usage")
        write_table(metrics.usage_distribution(fact), out, "usage_distribution")
    return decision


def _forest(spark: SparkSession, root: str) -> model.UsageForest:
    out = work_dir(spark, "usage_forest")
    write_table(training_set(spark, root), out, "training_set")
    return model.UsageForest(read_written(spark, out, "training_set"), store=shared_dir(spark, "usage_models"))


def usage_forest(spark: SparkSession, root: str) -> DataFrame:
    return _forest(spark, root).test_predictions()


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    return model.regression_metrics(_forest(spark, root).test_predictions())


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    return _forest(spark, root).importances()


def score_usage(spark: SparkSession, root: str) -> DataFrame:
    return _forest(spark, root).scores()


def underrated(spark: SparkSession, root: str) -> DataFrame:
    return model.underrated(_forest(spark, root).scores())


# -- insights and run records -------------------------------------------------

def _analysis(spark: SparkSession, root: str) -> dashboard.Analysis:
    m, out = Model(spark, root), work_dir(spark, "analysis")
    dim, fact = written(m.dim, out, "entity_dim"), written(m.fact, out, "usage_facts")
    effectiveness = written(m.effectiveness, out, "type_effectiveness")
    return dashboard.analyse(dim, fact, effectiveness, out, shared_dir(spark, "usage_models"))


def strategic_insights(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.insight_lines(_analysis(spark, root))


def insight_table(spark: SparkSession, root: str, generated_at: dt.datetime | None = None) -> DataFrame:
    return insights.insight_table(dashboard.insight_lines(_analysis(spark, root)),
                                  generated_at or DEFAULT_AS_OF)


def recommendations(spark: SparkSession, root: str) -> DataFrame:
    a = _analysis(spark, root)
    return insights.recommendations(a.top_usage, a.top_types, a.underrated)


def etl_summary(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    m = Model(spark, root)
    fact = m.fact
    return insights.etl_summary(metrics.dimension_summary(m.dim), metrics.fact_summary(fact),
                                metrics.top_viability(fact), as_of or DEFAULT_AS_OF)


# -- whole runs that write tables ---------------------------------------------

def refresh_marts(spark: SparkSession, root: str, out_dir: str | None = None,
                  as_of: dt.datetime | None = None) -> DataFrame:
    out = out_dir or work_dir(spark, "refresh_marts")
    return refresh.refresh_marts(spark, Warehouse(spark, root), out, as_of or DEFAULT_AS_OF)


def collect_entities(spark: SparkSession, root: str, out_dir: str | None = None,
                     as_of: dt.datetime | None = None, docs_root: str | None = None) -> DataFrame:
    out = out_dir or work_dir(spark, "collect_entities")
    landed = Warehouse(spark, docs_root or root).entity_docs
    return collect.collect_entities(spark, landed, Warehouse(spark, root), out, as_of or DEFAULT_AS_OF)


def collect_usage(spark: SparkSession, root: str, out_dir: str | None = None,
                  as_of: dt.datetime | None = None, reports_root: str | None = None) -> DataFrame:
    out = out_dir or work_dir(spark, "collect_usage")
    landed = Warehouse(spark, reports_root or root).usage_reports
    return collect.collect_usage(spark, landed, Warehouse(spark, root).usage_stats, out,
                                 as_of or DEFAULT_AS_OF)


def ingest_audit(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    wh, out = Warehouse(spark, root), out_dir or work_dir(spark, "ingest_audit")
    write_table(reports.explode_rows(wh.usage_reports), out, "rows")
    rows = read_written(spark, out, "rows")
    write_table(loads.report_versions(wh.usage_reports, rows), out, "versions")
    manifest = index.ingest_manifest(wh.index_pages, wh.usage_reports)
    usage = audit.audit_usage(manifest, rows, read_written(spark, out, "versions"), wh.usage_stats)
    write_table(audit.audit_entities(wh.entity_docs, wh.entities).unionByName(usage), out, "ingest_audit")
    return read_written(spark, out, "ingest_audit")


def load_sufficiency(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    out = work_dir(spark, "loads")
    ent_run = collect_entities(spark, root, f"{out}/entities", as_of)
    use_run = collect_usage(spark, root, f"{out}/usage", as_of)
    usage_after = Warehouse(spark, f"{out}/usage").usage_stats
    return collect.load_sufficiency(spark, ent_run, use_run, usage_after)


def dashboard_export(spark: SparkSession, root: str, out_dir: str | None = None,
                     as_of: dt.datetime | None = None, marts_dir: str | None = None) -> DataFrame:
    """Analyse the marts and export dashboard datasets.

    The marts are built first, unless ``marts_dir`` names a folder of stored
    ones; a mart that is missing there counts as empty.
    """
    out = out_dir or work_dir(spark, "dashboard_export")
    if marts_dir is None:
        marts_dir = f"{out}/marts"
        refresh.refresh_marts(spark, Warehouse(spark, root), marts_dir, as_of or DEFAULT_AS_OF)
    m = Model(spark, root)
    built = zip(dashboard.DATASETS, (m.dim, m.fact, m.effectiveness, m.trends), strict=True)
    return dashboard.dashboard_export(spark, marts_dir, f"{out}/export", as_of or DEFAULT_AS_OF,
                                      {name: df.schema for name, df in built}, shared_dir(spark, "usage_models"))


# -- streams ------------------------------------------------------------------

def stream_entity_docs(spark: SparkSession, root: str, out_dir: str | None = None,
                       as_of: dt.datetime | None = None) -> DataFrame:
    out = out_dir or work_dir(spark, "stream_entity_docs")
    wh = Warehouse(spark, root)
    base = {name: wh.table(name) for name in stream_entities.TABLES}
    return stream_entities.stream_entity_docs(spark, table_glob(root, "entity_docs"), base, f"{out}/state",
                                              f"{out}/checkpoint", as_of or DEFAULT_AS_OF)


def stream_usage_reports(spark: SparkSession, root: str, out_dir: str | None = None,
                         as_of: dt.datetime | None = None) -> DataFrame:
    out = out_dir or work_dir(spark, "stream_usage_reports")
    return stream_usage.stream_usage_reports(spark, table_glob(root, "usage_reports"),
                                             Warehouse(spark, root).usage_stats, f"{out}/state",
                                             f"{out}/checkpoint", as_of or DEFAULT_AS_OF)
