"""Read-only queries over a folder of engine tables, with the engine's defaults.

Every function takes ``(spark, folder, **parameters)`` and returns a lazy
DataFrame; nothing is written.  ``folder`` holds one Parquet table per
logical name (see :class:`rosterline.sources.tables.TableSource`); pass a
``source`` to read the tables from elsewhere.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.functions import countries as C
from rosterline.functions import rules as R
from rosterline.functions.clock import DEFAULT_AS_OF, new_uuid, ts_lit, utc_date
from rosterline.operators import bundles, calendar, catalog, mart, measures, membership, propensity, roster
from rosterline.sources.schemas import TABLES as _KNOWN_TABLES
from rosterline.sources.tables import TableSource

DEFAULT_COUNTRY = 4
DEFAULT_CATEGORY = "ACTIVES"
DEFAULT_ENGINE = "SEGMENT-ENGINE-ACTIVES"

# Cycle look-back per category: how many recent unit cycles a rule sees.
LAST_CYCLES = {
    "ACTIVES": 4, "ADJUSTS": 3, "BEGINNINGS": 3, "BEGINNINGSCOMPLETE": 4, "BIRTHDAY": 3,
    "CYCLES": 4, "FIRSTORDER": 3, "INACTIVES": 3, "ORDERS": 3, "REGISTERED": 6,
    "RESELLER": 3, "TITLE": 3, "STARTERKIT": 3,
}
DEFAULT_LAST_CYCLES = 3
# The rule method the performance-index queries evaluate.
PERFORMANCE_INDEX_METHOD = "validatePerformanceIndex"


def _src(folder: str, source: TableSource | None) -> TableSource:
    return source if source is not None else TableSource(folder)


def _t(spark: SparkSession, folder: str, name: str, source: TableSource | None = None) -> DataFrame:
    return _src(folder, source).load(spark, name)


def _loader(spark: SparkSession, folder: str, source: TableSource | None):
    src = _src(folder, source)

    def load(name: str) -> DataFrame:
        return src.load(spark, name)

    return load


# --- calendar -------------------------------------------------------------------------------


def open_units(spark, folder, country=DEFAULT_COUNTRY, level=None, as_of=DEFAULT_AS_OF, source=None):
    """Units of a country and level whose cycle is open at ``as_of``, with the parent's name."""
    lvl = C.roster_level(country) if level is None else level
    return calendar.open_units(_t(spark, folder, "commercial_structure", source), country, lvl, as_of)


def unit_parent_link(spark, folder, source=None):
    """Every distinct unit-cycle joined to its parent row of the same cycle."""
    return calendar.unit_parent_link(_t(spark, folder, "commercial_structure", source))


def recent_unit_cycles(spark, folder, country=DEFAULT_COUNTRY, level=None, n=DEFAULT_LAST_CYCLES,
                       as_of=DEFAULT_AS_OF, tenant_scoped=False, source=None):
    """Latest ``n`` started cycles per unit, ranked per unit code across tenants by default."""
    lvl = C.roster_level(country) if level is None else level
    return calendar.recent_unit_cycles(_t(spark, folder, "commercial_structure", source), country,
                                       lvl, n, as_of, tenant_scoped)


def recent_unit_cycles_by_tenant(spark, folder, country=DEFAULT_COUNTRY, level=None,
                                 n=DEFAULT_LAST_CYCLES, as_of=DEFAULT_AS_OF, source=None):
    """Latest ``n`` started cycles of each tenant's own unit."""
    return recent_unit_cycles(spark, folder, country, level, n, as_of, True, source)


def unit_ancestry(spark, folder, source=None):
    """Every unit-cycle with each ancestor reached through same-cycle parent links."""
    return calendar.unit_ancestry(_t(spark, folder, "commercial_structure", source))


# --- roster ---------------------------------------------------------------------------------


def latest_relations(spark, folder, country=DEFAULT_COUNTRY, source=None):
    """Newest eligible consultant relation version per tenant and person (ties kept)."""
    return roster.latest_relations(_t(spark, folder, "business_relation", source), country)


def current_roster(spark, folder, country=DEFAULT_COUNTRY, as_of=DEFAULT_AS_OF, source=None,
                   countries=None):
    """People whose newest eligible relation is in a unit with a cycle open at ``as_of``."""
    t = _loader(spark, folder, source)
    return roster.current_roster(t("business_relation"), t("brm_person"), t("commercial_structure"),
                                 country, as_of, countries)


def relations_of_unit_members(spark, folder, structure_code, country=DEFAULT_COUNTRY, company=1,
                              business_model=1, structure_level=3, source=None):
    """All consultant versions of the people ever assigned to one unit of a tenant."""
    return roster.relations_of_unit_members(_t(spark, folder, "business_relation", source), country,
                                            company, business_model, structure_level, structure_code)


def first_cycle_by_person(spark, folder, country=DEFAULT_COUNTRY, source=None):
    """First active cycle per person code, excluding anyone ever terminated."""
    return roster.first_cycle_by_person(_t(spark, folder, "business_relation", source), country)


def roster_size_by_unit(spark, folder, country=DEFAULT_COUNTRY, as_of=DEFAULT_AS_OF, source=None):
    """Distinct roster people per open unit and cycle."""
    return roster.roster_size_by_unit(current_roster(spark, folder, country, as_of, source))


def roster_rollup_by_ancestor(spark, folder, country=DEFAULT_COUNTRY, as_of=DEFAULT_AS_OF, source=None):
    """Distinct roster people in or below every unit, per cycle."""
    r = current_roster(spark, folder, country, as_of, source)
    structure = _t(spark, folder, "commercial_structure", source)
    cycles = calendar.open_cycles(structure, country, C.roster_level(country), as_of)
    open_now = structure.join(cycles, cycles.columns, "left_semi")
    return roster.roster_rollup_by_ancestor(r, calendar.unit_ancestry(open_now))


def roster_unit_moves(spark, folder, country=DEFAULT_COUNTRY, before="2026-04-12 12:00:00",
                      after=DEFAULT_AS_OF, source=None):
    """People whose roster units differ between the ``before`` and ``after`` instants."""
    return roster.roster_unit_moves(current_roster(spark, folder, country, before, source),
                                    current_roster(spark, folder, country, after, source))


def relations_without_person_mapping(spark, folder, source=None):
    """Relation ids with no person mapping, with their number of versions."""
    return roster.relations_without_person_mapping(_t(spark, folder, "business_relation", source),
                                                   _t(spark, folder, "brm_person", source))


# --- catalog --------------------------------------------------------------------------------


def category_by_name(spark, folder, name=DEFAULT_CATEGORY, source=None):
    """Rule categories whose name equals ``name`` exactly."""
    return catalog.category_by_name(_t(spark, folder, "segmentation_category", source), name)


def rules_by_category(spark, folder, country=DEFAULT_COUNTRY, category=DEFAULT_CATEGORY,
                      multiple=False, period=0, source=None):
    """Scheduled type-1 rules of a country and category."""
    t = _loader(spark, folder, source)
    return catalog.rules_by_category(t("segmentation"), t("subsegmentation"),
                                     t("segmentation_category"), country, category, multiple, period)


def rule_by_id(spark, folder, subsegmentation_id, country=DEFAULT_COUNTRY, source=None):
    """One type-1 rule of a country by id, whatever its category and schedule."""
    return catalog.rule_by_id(_t(spark, folder, "segmentation", source),
                              _t(spark, folder, "subsegmentation", source), country,
                              subsegmentation_id)


def candidates(spark, folder, country=DEFAULT_COUNTRY, as_of=DEFAULT_AS_OF,
               category=DEFAULT_CATEGORY, multiple=False, period=0, rules=None, source=None,
               countries=None, rule_count=None):
    """Roster people paired with every selected rule of their tenant, with the country code."""
    r = rules if rules is not None else rules_by_category(spark, folder, country, category,
                                                          multiple, period, source)
    return catalog.candidates(current_roster(spark, folder, country, as_of, source, countries), r, countries,
                              rule_count)


# --- membership -----------------------------------------------------------------------------


def current_membership(spark, folder, source=None, history=None):
    """Newest stored membership row per company, country, person and rule."""
    h = history if history is not None else _t(spark, folder, "person_subsegmentation", source)
    return membership.current_membership(h)


def base_with_state(spark, folder, country=DEFAULT_COUNTRY, as_of=DEFAULT_AS_OF,
                    category=DEFAULT_CATEGORY, multiple=False, period=0, rules=None, source=None,
                    history=None, rule_count=None, countries=None):
    """Distinct candidates with their stored membership state attached."""
    cand = candidates(spark, folder, country, as_of, category, multiple, period, rules, source,
                      countries, rule_count)
    return membership.base_with_state(cand, current_membership(spark, folder, source, history))


def unevaluated_members(spark, folder, country=DEFAULT_COUNTRY, as_of=DEFAULT_AS_OF,
                        category=DEFAULT_CATEGORY, multiple=False, period=0, source=None):
    """Current members of the category's rules that a run cannot evaluate (and so never exits)."""
    base = base_with_state(spark, folder, country, as_of, category, multiple, period, None, source)
    cycles = calendar.open_cycles(_t(spark, folder, "commercial_structure", source), country,
                                  C.roster_level(country), as_of)
    return membership.unevaluated_members(base, _t(spark, folder, "consultant_index", source), cycles)


def rule_evaluation_coverage(spark, folder, country=DEFAULT_COUNTRY, as_of=DEFAULT_AS_OF,
                             category=DEFAULT_CATEGORY, multiple=False, period=0, source=None):
    """Per rule of the category: candidates, evaluable candidates and current members."""
    base = base_with_state(spark, folder, country, as_of, category, multiple, period, None, source)
    cycles = calendar.open_cycles(_t(spark, folder, "commercial_structure", source), country,
                                  C.roster_level(country), as_of)
    return membership.rule_evaluation_coverage(base, _t(spark, folder, "consultant_index", source),
                                               cycles)


def roster_without_profile(spark, folder, country=DEFAULT_COUNTRY, as_of=DEFAULT_AS_OF, source=None):
    """Roster people with no profile row."""
    return roster.roster_without_profile(current_roster(spark, folder, country, as_of, source),
                                         _t(spark, folder, "person_profile", source))


def segment_members_current(spark, folder, source=None):
    """People whose newest stored state for a rule is membership."""
    return membership.segment_members_current(current_membership(spark, folder, source))


def segment_size_by_rule(spark, folder, source=None):
    """Current members per rule, country and company."""
    return membership.segment_size_by_rule(segment_members_current(spark, folder, source))


def membership_flow_by_day(spark, folder, source=None):
    """Entries and exits recorded per rule and UTC day."""
    return membership.membership_flow_by_day(_t(spark, folder, "person_subsegmentation", source))


def membership_spells(spark, folder, source=None):
    """Entry-to-exit membership spells per person and rule."""
    return membership.membership_spells(_t(spark, folder, "person_subsegmentation", source))


def departed_members(spark, folder, country=DEFAULT_COUNTRY, as_of=DEFAULT_AS_OF, source=None):
    """People still stored as members of a rule who have left the current roster.

    No run evaluates them, so they never exit; this explains segments that never shrink.
    """
    spells = membership_spells(spark, folder, source).where((F.col("country") == country) & F.col("exited_at").isNull())
    people = current_roster(spark, folder, country, as_of, source).select("company", "person_id").distinct()
    return spells.join(people, ["company", "person_id"], "left_anti").select(
        "country", "company", "person_id", "subsegmentation_id", "entered_at")


def segment_transition_matrix(spark, folder, country=DEFAULT_COUNTRY, category=DEFAULT_CATEGORY, source=None):
    """How many people stay in, enter, leave or move between a category's segments at each run."""
    t = _loader(spark, folder, source)
    segments = catalog.category_segments(t("segmentation"), t("subsegmentation"), t("segmentation_category"),
                                         country, category)
    return membership.segment_transitions(t("person_subsegmentation"), segments)


def hierarchy_start_cycle(spark, folder, person_country_id=18, source=None):
    """Distinct recommended-hierarchy start cycles of the people of a person-country id."""
    return roster.hierarchy_start_cycle(_t(spark, folder, "recommended_sales_hierarchy", source),
                                        _t(spark, folder, "person_profile", source), person_country_id)


def redundant_history_events(spark, folder, source=None):
    """History events that change nothing, with the previous row's id."""
    return membership.redundant_history_events(_t(spark, folder, "person_subsegmentation", source))


def segment_reach_approx(spark, folder, source=None):
    """Approximate distinct people who ever entered each rule's segment."""
    return membership.segment_reach_approx(_t(spark, folder, "person_subsegmentation", source))


# --- bundles --------------------------------------------------------------------------------


def index_bundle(spark, folder, country=DEFAULT_COUNTRY, as_of=DEFAULT_AS_OF,
                 category=DEFAULT_CATEGORY, multiple=False, period=0, rules=None, source=None,
                 history=None, rule_count=None):
    """Candidates with this cycle's index row of their rule's index code."""
    base = base_with_state(spark, folder, country, as_of, category, multiple, period, rules, source,
                           history, rule_count)
    cycles = calendar.open_cycles(_t(spark, folder, "commercial_structure", source), country,
                                  C.roster_level(country), as_of)
    return bundles.index_bundle(base, _t(spark, folder, "consultant_index", source), cycles)


def index_history_bundle(spark, folder, country=DEFAULT_COUNTRY, as_of=DEFAULT_AS_OF,
                         category=DEFAULT_CATEGORY, multiple=False, period=0, n=DEFAULT_LAST_CYCLES,
                         source=None):
    """Candidates with profile, whole index history, first cycle and recent unit cycles."""
    t = _loader(spark, folder, source)
    base = base_with_state(spark, folder, country, as_of, category, multiple, period, None, source)
    return bundles.index_history_bundle(
        base, t("person_profile"), t("consultant_index"),
        first_cycle_by_person(spark, folder, country, source),
        recent_unit_cycles(spark, folder, country, None, n, as_of, False, source),
    )


def order_bundle(spark, folder, country=DEFAULT_COUNTRY, as_of=DEFAULT_AS_OF,
                 category=DEFAULT_CATEGORY, multiple=False, period=0, n=DEFAULT_LAST_CYCLES,
                 source=None):
    """Candidates with profile, all orders, first cycle and recent unit cycles."""
    t = _loader(spark, folder, source)
    base = base_with_state(spark, folder, country, as_of, category, multiple, period, None, source)
    return bundles.order_bundle(
        base, t("person_profile"), t("sales_consultant_order"),
        first_cycle_by_person(spark, folder, country, source),
        recent_unit_cycles(spark, folder, country, None, n, as_of, False, source),
    )


def title_bundle(spark, folder, country=DEFAULT_COUNTRY, as_of=DEFAULT_AS_OF,
                 category=DEFAULT_CATEGORY, multiple=False, period=0, source=None):
    """Candidates with the receivables of their person's candidate orders."""
    base = base_with_state(spark, folder, country, as_of, category, multiple, period, None, source)
    return bundles.title_bundle(base, _t(spark, folder, "sales_consultant_order", source),
                                _t(spark, folder, "debit_titles", source))


def candidate_orders(spark, folder, country=DEFAULT_COUNTRY, as_of=DEFAULT_AS_OF,
                     category=DEFAULT_CATEGORY, multiple=False, period=0, source=None):
    """Distinct orders of the candidates' people, each once."""
    base = base_with_state(spark, folder, country, as_of, category, multiple, period, None, source)
    return bundles.candidate_orders(base, _t(spark, folder, "sales_consultant_order", source))


def orders_with_titles(spark, folder, country=DEFAULT_COUNTRY, as_of=DEFAULT_AS_OF,
                       category=DEFAULT_CATEGORY, multiple=False, period=0, source=None):
    """Each candidate order with each of its receivables, or nulls when it has none."""
    co = candidate_orders(spark, folder, country, as_of, category, multiple, period, source)
    return bundles.orders_with_titles(co, _t(spark, folder, "debit_titles", source))


def candidate_profiles(spark, folder, country=DEFAULT_COUNTRY, as_of=DEFAULT_AS_OF,
                       category=DEFAULT_CATEGORY, multiple=False, period=0, source=None):
    """Profile records of the candidates' people in the rule-input shape."""
    base = base_with_state(spark, folder, country, as_of, category, multiple, period, None, source)
    return bundles.candidate_profiles(base, _t(spark, folder, "person_profile", source))


# --- rule results and changes ---------------------------------------------------------------


def performance_results(bundle_df: DataFrame) -> DataFrame:
    """Evaluate performance-index rules on an index bundle."""
    measured = R.truncated(F.col("consultant_index.index_value"))
    return bundle_df.select(
        "country", "company", "business_model", "person_id", "subsegmentation_uid",
        "subsegmentation_id", "operational_cycle", "structure_code",
        F.col("index_value").alias("target"), measured.alias("measured"),
        F.col("current.status").alias("previous_status"),
        R.evaluate(bundle_df, R.INDEX).alias("result"),
    )


def performance_index_results(spark, folder, country=DEFAULT_COUNTRY, as_of=DEFAULT_AS_OF,
                              category=DEFAULT_CATEGORY, multiple=False, period=0, rules=None,
                              source=None, history=None):
    """Each candidate's performance-index result against its stored state."""
    r = rules if rules is not None else rules_by_category(spark, folder, country, category,
                                                          multiple, period, source)
    checked = R.check_rules(r, R.restrict(R.REGISTRY, [PERFORMANCE_INDEX_METHOD]))
    b = index_bundle(spark, folder, country, as_of, category, multiple, period, r, source, history,
                     checked.rules)
    return performance_results(b)


def membership_changes(spark, folder, country=DEFAULT_COUNTRY, as_of=DEFAULT_AS_OF,
                       category=DEFAULT_CATEGORY, multiple=False, period=0, run_ts=None,
                       engine=DEFAULT_ENGINE, source=None):
    """Entry and exit events, one per evaluated row that differs from the stored state."""
    res = performance_index_results(spark, folder, country, as_of, category, multiple, period,
                                    None, source)
    return membership.changes(res, run_ts, engine, collapse=False)


def membership_changes_deduped(spark, folder, country=DEFAULT_COUNTRY, as_of=DEFAULT_AS_OF,
                               category=DEFAULT_CATEGORY, multiple=False, period=0, run_ts=None,
                               engine=DEFAULT_ENGINE, source=None):
    """At most one entry or exit event per person and rule."""
    res = performance_index_results(spark, folder, country, as_of, category, multiple, period,
                                    None, source)
    return membership.changes(res, run_ts, engine, collapse=True)


def engine_run_log(spark, folder, category=DEFAULT_CATEGORY, project="segmentation-engine",
                   run_ts=None, source=None):
    """The one-row run record of a segmentation run for ``category``."""
    cats = _t(spark, folder, "segmentation_category", source)
    ts = ts_lit(run_ts)
    return cats.agg(
        F.min(F.when(F.col("segmentationcategory_name") == F.lit(category),
                     F.col("segmentationcategory_id"))).alias("_id")
    ).select(
        F.upper(F.lit(project)).alias("application_id"),
        utc_date(ts).alias("history_date"),
        F.lit(1).alias("hour_range"),
        F.coalesce(F.col("_id"), F.lit(0)).cast("long").alias("engine_id"),
        new_uuid().alias("uuid"),
        F.lit(None).cast("string").alias("payload"),
        ts.alias("process_date"),
    )


def order_activity_panel(spark, folder, country=DEFAULT_COUNTRY, source=None, first_seq=1):
    """Person x cycle activity panel behind the order-propensity model, from cycle ``first_seq`` on."""
    t = _loader(spark, folder, source)
    cycles = propensity.cycle_sequence(t("commercial_structure"), country)
    persons = propensity.people(t("business_relation"), t("brm_person"), country)
    return propensity.activity_panel(t("sales_consultant_order"), t("consultant_index"), persons,
                                     cycles, country, C.country_code(country), first_seq)


def next_cycle_order_propensity(spark, folder, country=DEFAULT_COUNTRY, as_of=DEFAULT_AS_OF,
                                source=None):
    """Chance that each current roster person orders in the cycle after the open one."""
    cycles = propensity.cycle_sequence(_t(spark, folder, "commercial_structure", source), country)
    panel = order_activity_panel(spark, folder, country, source)
    open_panel = order_activity_panel(spark, folder, country, source,
                                      propensity.first_open_seq(cycles, as_of))
    return propensity.next_cycle_order_propensity(
        current_roster(spark, folder, country, as_of, source), panel, cycles, as_of, open_panel)


# --- measures -------------------------------------------------------------------------------


def orders_per_person_cycle(spark, folder, source=None):
    """Distinct orders and first and last order dates per person and order cycle."""
    return measures.orders_per_person_cycle(_t(spark, folder, "sales_consultant_order", source))


def open_titles_per_person(spark, folder, as_of=DEFAULT_AS_OF, source=None):
    """Unpaid and overdue receivables per person key at ``as_of``."""
    return measures.open_titles_per_person(_t(spark, folder, "debit_titles", source), as_of)


def orphan_debit_titles(spark, folder, source=None):
    """Receivables whose order does not exist."""
    return measures.orphan_debit_titles(_t(spark, folder, "debit_titles", source),
                                        _t(spark, folder, "sales_consultant_order", source))


def index_corrections(spark, folder, source=None):
    """Index keys delivered with conflicting values."""
    return measures.index_corrections(_t(spark, folder, "consultant_index", source))


def index_value_quantiles_approx(spark, folder, source=None):
    """Approximate median and 90th percentile of each index per country and cycle."""
    return measures.index_value_quantiles_approx(_t(spark, folder, "consultant_index", source))


def buyers_per_cycle_approx(spark, folder, source=None):
    """Approximate distinct buyers per company, country code and order cycle."""
    return measures.buyers_per_cycle_approx(_t(spark, folder, "sales_consultant_order", source))


def cohort_order_retention(spark, folder, country=DEFAULT_COUNTRY, source=None, countries=None):
    """Of the people who became active in a cycle, how many order in it and in each later one."""
    t = _loader(spark, folder, source)
    codes = t("business_relation").where(F.col("country") == country).select("brm_person_uid", "person_code").distinct()
    people = codes.join(t("brm_person").select("brm_person_uid", F.col("person_uid").alias("person_id")).distinct(),
                        "brm_person_uid").where("person_id is not null")
    cohorts = people.join(first_cycle_by_person(spark, folder, country, source), "person_code").groupBy(
        "person_id").agg(F.min("first_cycle").alias("cohort_cycle"))
    orders = t("sales_consultant_order").where(F.col("country_code") == C.country_code(country, countries))
    cycles = t("commercial_structure").where(F.col("country") == country).select("operational_cycle").distinct()
    return measures.cohort_order_retention(orders, cohorts, cycles)


def consultant_mart(spark, folder, country=DEFAULT_COUNTRY, as_of=DEFAULT_AS_OF, n=DEFAULT_LAST_CYCLES,
                    source=None, countries=None):
    """Each roster person's units, start, order activity, receivables and segments in one row."""
    t = _loader(spark, folder, source)
    recent = calendar.recent_unit_cycles(t("commercial_structure"), country, C.roster_level(country, countries), n, as_of)
    return mart.consultant_mart(
        current_roster(spark, folder, country, as_of, source, countries), first_cycle_by_person(spark, folder, country, source),
        recent, t("sales_consultant_order"), t("debit_titles"), segment_members_current(spark, folder, source),
        country, C.country_code(country, countries), as_of)


def unit_sales_report(spark, folder, country=DEFAULT_COUNTRY, source=None, countries=None):
    """Orders and sellers per unit and cycle at every level, by where the seller was when ordering."""
    t = _loader(spark, folder, source)
    relations = t("business_relation").where((F.col("country") == country) & (F.col("role") == roster.ROLE_CONSULTANT)
                                             & (F.col("function") == roster.FUNCTION_CONSULTANT))
    orders = t("sales_consultant_order").where(F.col("country_code") == C.country_code(country, countries))
    ancestry = calendar.unit_ancestry(t("commercial_structure").where(F.col("country") == country))
    return measures.unit_sales_report(orders, relations, t("brm_person"), ancestry, country)


def segment_entry_effect(spark, folder, country=DEFAULT_COUNTRY, days=40, as_of=DEFAULT_AS_OF, source=None, countries=None):
    """Per segment, what people ordered in the days before and after they entered it."""
    orders = _t(spark, folder, "sales_consultant_order", source).where(F.col("country_code") == C.country_code(country, countries))
    spells = membership.membership_spells(_t(spark, folder, "person_subsegmentation", source).where(F.col("country") == country))
    return measures.segment_entry_effect(spells, orders, days, as_of)


def table_row_count(spark, folder, table="sales_consultant_order", source=None):
    """Row count of a table of ``folder``, of a view or catalog table by name, or of a SQL query."""
    if table in _KNOWN_TABLES:
        df = _t(spark, folder, table, source)
    elif re.fullmatch(r"\s*(?:\w+|`[^`]+`)(?:\.(?:\w+|`[^`]+`))*\s*", table):
        df = spark.table(table.strip())
    else:
        df = spark.sql(table)
    return measures.row_count(df)

