"""The segmentation job: evaluate a category's rules and append membership changes.

One run, for one country and category (or one rule), is:

1. select the rules and fail before any work if one cannot be evaluated;
2. build the roster of people in units with an open cycle at ``as_of``;
3. pair people with the rules of their tenant and attach the stored state;
4. attach what the rules read (index, profile, order or title features);
5. evaluate the rules as column expressions;
6. keep the results that differ from the stored state as entry/exit events;
7. stage the events under the session's checkpoint folder (this fixes their
   random ids and cuts them loose from the history they were computed from);
8. append them to the history, then append one run record.

Steps 2-6 are one lazy plan.  A rerun after a stop is safe: it compares
against the history including whatever the stopped run appended, so it
emits only the events still missing, never a duplicate or opposite one.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from rosterline.functions import rules as R
from rosterline.functions.clock import DEFAULT_AS_OF, to_utc
from rosterline.functions import countries as C
from rosterline.functions.sizing import broadcast_if_small
from rosterline.operators import bundles, calendar, catalog, features, membership, roster
from rosterline.plans import queries as Q
from rosterline.sources import schemas, sinks
from rosterline.sources.tables import TableSource, conform_columns

LOG = logging.getLogger(__name__)

# Categories whose rules compare performance indexes.
INDEX_CATEGORIES = ("ACTIVES", "ADJUSTS", "BEGINNINGS", "BEGINNINGSCOMPLETE", "CYCLES", "INACTIVES")


@dataclass(frozen=True)
class MembershipStore:
    """The append-only membership history.

    ``read_paths`` are Parquet locations that together hold the history;
    new events are appended to ``append_path``, which is read as part of
    the history from then on.
    """

    read_paths: tuple[str, ...]
    append_path: str

    def read(self, spark: SparkSession) -> DataFrame:
        parts = []
        for path in dict.fromkeys((*self.read_paths, self.append_path)):
            try:
                parts.append(spark.read.schema(schemas.PERSON_SUBSEGMENTATION).parquet(path))
            except AnalysisException as exc:
                if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
                    raise
        if not parts:
            return spark.createDataFrame([], schemas.PERSON_SUBSEGMENTATION)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return conform_columns(out, schemas.PERSON_SUBSEGMENTATION)

    def current(self, spark: SparkSession) -> DataFrame:
        """Newest state per (company, country, person_id, subsegmentation_id)."""
        return membership.current_membership(self.read(spark))

    def append(self, events: DataFrame) -> None:
        events.select(*membership.HISTORY_COLUMNS).write.mode("append").parquet(self.append_path)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints; required for staging."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir (a folder shared by all executors) before running")
    return root.rstrip("/")


def default_engine_label(category: str) -> str:
    return f"SEGMENT-ENGINE-{category}"


def select_rules(spark: SparkSession, source: TableSource, country: int, category: str | None,
                 multiple: bool, period: int, rule_id: int | None) -> DataFrame:
    if rule_id is not None:
        return catalog.rule_by_id(source.load(spark, "segmentation"),
                                  source.load(spark, "subsegmentation"), country, rule_id)
    return catalog.rules_by_category(source.load(spark, "segmentation"),
                                     source.load(spark, "subsegmentation"),
                                     source.load(spark, "segmentation_category"),
                                     country, category, multiple, period)


def build_bundle(spark: SparkSession, source: TableSource, base: DataFrame, bundle: str,
                 country: int, as_of, n: int, tenant_scoped: bool = False,
                 linked: DataFrame | None = None, countries: dict | None = None) -> DataFrame:
    """Attach to the base what rules of ``bundle`` read.

    ``linked`` is the calendar joined to parents, shared by the run's branches.
    """
    structure = source.load(spark, "commercial_structure")
    if linked is None:
        linked = calendar.unit_parent_link(structure)
    level = C.roster_level(country, countries)
    if bundle in (R.INDEX, R.BASE):
        cycles = calendar.open_cycles(structure, country, level, as_of, linked)
        index = source.load(spark, "consultant_index")
        if bundle == R.INDEX:
            return bundles.index_bundle(base, index, cycles)
        return features.index_activity(base, index, cycles)
    orders = source.load(spark, "sales_consultant_order")
    if bundle == R.TITLES:
        return features.title_features(base, orders, source.load(spark, "debit_titles"), as_of)
    profiles = source.load(spark, "person_profile")
    first = roster.first_cycle_by_person(source.load(spark, "business_relation"), country)
    recent = calendar.recent_unit_cycles(structure, country, level, n, as_of, tenant_scoped, linked)
    if bundle == R.PROFILE:
        return features.profile_features(base, profiles, first, recent, linked)
    if bundle == R.ORDERS:
        return features.order_features(base, profiles, orders, first, recent)
    raise ValueError(f"unknown bundle {bundle!r}")


def build_base(spark: SparkSession, source: TableSource, current: DataFrame, rules: DataFrame,
               *, country: int, as_of, linked: DataFrame | None = None,
               rule_count: int | None = None, countries: dict | None = None) -> DataFrame:
    """Distinct candidates (open-cycle roster x rules of the tenant) with their stored state."""
    roster_df = roster.current_roster(
        source.load(spark, "business_relation"), source.load(spark, "brm_person"),
        source.load(spark, "commercial_structure"), country, as_of, countries, linked)
    cand = catalog.candidates(roster_df, rules, countries, rule_count)
    return membership.base_with_state(cand, current)


def evaluate_rules(spark: SparkSession, source: TableSource, base: DataFrame, methods: Iterable[str],
                   registry: dict, *, country: int, as_of, n: int, tenant_scoped: bool = False,
                   linked: DataFrame | None = None, countries: dict | None = None) -> DataFrame:
    """One result per evaluated row of the base, whichever bundles the rules read.

    Each candidate goes to the bundle that its rule's method reads.  A
    bundle is built only if a method needs it, and from its own candidates alone.
    """
    parts = []
    by_bundle = R.methods_by_bundle(methods, registry) or {R.INDEX: []}
    for bundle, names in by_bundle.items():
        mine = base if len(by_bundle) == 1 else base.where(F.col("subsegmentation_function").isin(names))
        bundled = build_bundle(spark, source, mine, bundle, country, as_of, n, tenant_scoped, linked, countries)
        parts.append(bundled.select(
            "country", "company", "business_model", "person_id", "subsegmentation_uid",
            "subsegmentation_id", F.col("current.status").alias("previous_status"),
            R.evaluate(bundled, bundle, registry).alias("result"),
        ))
    return reduce(DataFrame.unionByName, parts)


def _stage_changes(spark: SparkSession, source: TableSource, store: MembershipStore, rules: DataFrame, checked: R.RuleCheck,
                   registry: dict, engine: str | None, run_ts, collapse: bool, *, country: int, as_of, n: int,
                   tenant_scoped: bool = False, countries: dict | None = None) -> DataFrame:
    """Write the events of one run to the shared folder and return them.

    Without an ``engine`` label the rules carry their own in a column.
    """
    staged_path = f"{checkpoint_root(spark)}/segmentation-runs/{uuid.uuid4().hex}"
    # The calendar joined to parents is a small dimension read by several branches of the run.
    linked = calendar.unit_parent_link(source.load(spark, "commercial_structure")).cache()
    # The base feeds the bundles' feature branches and the final joins; keep it for the run.
    base = build_base(spark, source, store.current(spark), rules, country=country, as_of=as_of, linked=linked,
                      rule_count=checked.rules, countries=countries).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        results = evaluate_rules(spark, source, base, checked.methods, registry, country=country, as_of=as_of, n=n,
                                 tenant_scoped=tenant_scoped, linked=linked, countries=countries)
        if engine is None:
            results = results.join(broadcast_if_small(rules.select("subsegmentation_uid", "engine").distinct()), "subsegmentation_uid")
        membership.changes(results, run_ts, engine, collapse=collapse).write.mode("overwrite").parquet(staged_path)
    finally:
        linked.unpersist()
        base.unpersist()
    return spark.read.schema(schemas.PERSON_SUBSEGMENTATION).parquet(staged_path)


def run_segmentation(spark: SparkSession, source: TableSource, store: MembershipStore, *,
                     country: int = Q.DEFAULT_COUNTRY, category: str | None = Q.DEFAULT_CATEGORY,
                     multiple: bool = False, period: int = 0, as_of=DEFAULT_AS_OF, run_ts=None,
                     engine: str | None = None, rule_id: int | None = None, collapse: bool = True,
                     n: int | None = None, run_log=None,
                     project: str = "segmentation-engine", truncate_index: bool = True,
                     tenant_scoped: bool = False, methods=None,
                     registry: dict | None = None, countries: dict | None = None) -> DataFrame:
    """Run one segmentation job and return exactly the events it appended.

    ``rule_id`` runs a single rule regardless of category and schedule.
    ``collapse`` (the default) emits at most one event per person and rule;
    without it every evaluated row whose result differs from the stored
    state emits its own event.  ``n`` is the cycle look-back (category
    preset by default).  ``run_ts`` must be later than every stored event;
    it defaults to the current time.  ``truncate_index=False`` compares
    performance indexes with their targets as stored instead of truncated;
    ``tenant_scoped`` ranks recent unit cycles within each tenant instead of
    across tenants sharing a unit code.  ``methods`` limits the rule methods
    the run accepts (e.g. only the performance-index method); a selected rule
    with any other method fails the run before anything is written.
    ``registry`` replaces the built-in rule methods (name -> ``RuleMethod``),
    which is how a team adds its own rules.  ``countries`` (number -> ``Country``)
    replaces the built-in country constants.  ``run_log`` is a path, a table
    name or a ``TableSpec`` the run record is appended to.
    """
    ts = to_utc(run_ts)
    label = engine if engine is not None else default_engine_label(category or "RULE")
    look_back = n if n is not None else Q.LAST_CYCLES.get(category or "", Q.DEFAULT_LAST_CYCLES)
    reg = registry if registry is not None else R.registry(truncate_index)
    if methods is not None:
        reg = R.restrict(reg, methods)
    rules = select_rules(spark, source, country, category, multiple, period, rule_id).cache()
    try:
        staged = _stage_changes(spark, source, store, rules, R.check_rules(rules, reg), reg, label, ts, collapse, country=country,
                                as_of=as_of, n=look_back, tenant_scoped=tenant_scoped, countries=countries)
    finally:
        rules.unpersist()
    store.append(staged)
    if run_log:
        sinks.write(Q.engine_run_log(spark, "", category or "", project, ts, source), run_log, "append")
    return staged


def run_categories(spark: SparkSession, source: TableSource, store: MembershipStore, categories: Iterable[str], *,
                   country: int = Q.DEFAULT_COUNTRY, multiple: bool = False, period: int = 0, as_of=DEFAULT_AS_OF,
                   run_ts=None, n: int = Q.DEFAULT_LAST_CYCLES, registry: dict | None = None, run_log=None,
                   skip_faulty: bool = False, countries: dict[int, C.Country] | None = None) -> DataFrame:
    """Run the rules of several categories of a country in one plan and return the appended events.

    The roster, the stored history and each table of facts are read once for all of
    them.  A rule's method decides what the rule reads, not its category, so
    index, order and receivables rules can run together.  ``registry`` adds or replaces
    methods.  A rule that cannot be evaluated fails the run before anything
    is written; with ``skip_faulty`` it is logged and only its own category is left out.
    One run record is appended for each finished category.
    """
    ts, reg = to_utc(run_ts), R.REGISTRY if registry is None else registry
    wanted = sorted(set(categories))
    selected = [select_rules(spark, source, country, name, multiple, period, None).withColumn("category", F.lit(name)) for name in wanted]
    if not selected:
        return spark.createDataFrame([], schemas.PERSON_SUBSEGMENTATION)
    rules = reduce(DataFrame.unionByName, selected).withColumn("engine", F.concat(F.lit(default_engine_label("")), "category")).cache()
    try:
        checks = R.check_categories(rules, reg)
        faulty = {name: problem for name, problem in checks.items() if isinstance(problem, R.UnusableRules)}
        for name, problem in sorted(faulty.items()):
            if not skip_faulty:
                raise problem
            LOG.error("country %s, category %s: %s", country, name, problem)
        good = [check for name, check in checks.items() if name not in faulty]
        checked = R.RuleCheck(sum(check.rules for check in good), frozenset().union(*(check.methods for check in good)))
        staged = _stage_changes(spark, source, store, rules.where(~F.col("category").isin([*faulty])), checked, reg, None, ts, True,
                                country=country, as_of=as_of, n=n, countries=countries)
    finally:
        rules.unpersist()
    store.append(staged)
    finished = [Q.engine_run_log(spark, "", name, run_ts=ts, source=source) for name in wanted if name not in faulty]
    if run_log and finished:
        sinks.write(reduce(DataFrame.unionByName, finished), run_log, "append")
    return staged


def run_index_categories(spark: SparkSession, source: TableSource, store: MembershipStore, *,
                         countries: dict[int, C.Country] | None = None,
                         categories: Iterable[str] = INDEX_CATEGORIES, as_of=DEFAULT_AS_OF,
                         run_ts=None, run_log=None) -> DataFrame:
    """The nightly job: run every index category of every country and return the appended events.

    A country's categories share one plan.  A category with a rule that
    cannot be evaluated appends nothing for that country; the rule is logged
    and the others go on.  After a stop, run it again: it appends only what is
    still missing.
    """
    table = C.DEFAULT_COUNTRIES if countries is None else countries
    ts, names = to_utc(run_ts), list(categories)
    index_rules = R.restrict(R.REGISTRY, [Q.PERFORMANCE_INDEX_METHOD])
    runs = [run_categories(spark, source, store, names, country=country, as_of=as_of, run_ts=ts, registry=index_rules,
                           run_log=run_log, skip_faulty=True, countries=table) for country in sorted(table)]
    return reduce(DataFrame.unionByName, runs, spark.createDataFrame([], schemas.PERSON_SUBSEGMENTATION))
