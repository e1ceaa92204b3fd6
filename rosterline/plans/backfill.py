"""Rebuild a category's membership history from the facts.

After rules were added or mended, the stored history no longer says who
would have been in a segment.  This job works out the events that
the category's run would have appended at each of many past instants, had it run
at all of them, in one plan: the roster, the rules and the index table are read once,
and a person's state passes from instant to instant in a window.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.functions import countries as C
from rosterline.functions import rules as R
from rosterline.functions.clock import to_utc
from rosterline.functions.sizing import broadcast_if_small
from rosterline.operators import bundles, calendar, catalog, membership, roster
from rosterline.plans import queries as Q
from rosterline.plans.segmentation import default_engine_label, select_rules
from rosterline.sources import schemas
from rosterline.sources.tables import TableSource

# One run in every 20-day cycle that the calendar covers.
FIRST_RUN, LAST_RUN, RUN_EVERY = "2025-01-10 12:00:00", "2026-05-05 12:00:00", timedelta(days=20)


def run_instants(first=FIRST_RUN, last=LAST_RUN, every: timedelta = RUN_EVERY) -> list[datetime]:
    """Instants from ``first`` to ``last``, both included."""
    begin, end = to_utc(first), to_utc(last)
    return [begin + n * every for n in range((end - begin) // every + 1)]


def rebuilt_history(spark: SparkSession, source: TableSource, *, country: int = Q.DEFAULT_COUNTRY,
                    category: str = Q.DEFAULT_CATEGORY, multiple: bool = False, period: int = 0,
                    instants: Sequence | None = None, engine: str | None = None,
                    countries: dict[int, C.Country] | None = None) -> DataFrame:
    """The events of the category's runs at all ``instants``, as a lazy plan.

    Only the open cycles differ between instants; relations and facts are
    today's.  Someone without an index row for the open cycle keeps their
    state.  A later instant never changes an earlier event.  An unknown
    method or a missing target fails here, before anything is computed.
    """
    runs = sorted({to_utc(t) for t in (run_instants() if instants is None else instants)})
    rules = select_rules(spark, source, country, category, multiple, period, None)
    registry = R.restrict(R.REGISTRY, [Q.PERFORMANCE_INDEX_METHOD])
    checked = R.check_rules(rules, registry)
    if not runs:
        return spark.createDataFrame([], schemas.PERSON_SUBSEGMENTATION)
    units = calendar.units_open_at(source.load(spark, "commercial_structure"), country, C.roster_level(country, countries), runs)
    people = roster.roster_of_units(source.load(spark, "business_relation"), source.load(spark, "brm_person"), units, country, countries)
    base = catalog.candidates(people, rules, countries, checked.rules)
    evaluated = bundles.index_bundle(base, source.load(spark, "consultant_index"), units)
    results = evaluated.select(*bundles.TENANT, "person_id", "subsegmentation_id", "structure_code", "operational_cycle",
                               R.evaluate(evaluated, R.INDEX, registry).alias("result"))
    open_at = units.select(*bundles.TENANT, "structure_code", "operational_cycle", "open_at")
    results = results.join(broadcast_if_small(open_at), [*bundles.TENANT, "structure_code", "operational_cycle"])
    return membership.history_of_results(results.withColumn("run_at", F.explode("open_at")),
                                         default_engine_label(category) if engine is None else engine)


def rebuild_history(spark: SparkSession, source: TableSource, target: str, **parameters) -> DataFrame:
    """Write the rebuilt history as a new table at ``target`` and return it.

    ``parameters`` are those of :func:`rebuilt_history`.  The stored history
    is neither read nor changed.
    """
    rebuilt_history(spark, source, **parameters).write.mode("errorifexists").parquet(target)
    return spark.read.schema(schemas.PERSON_SUBSEGMENTATION).parquet(target)
