"""One wide row per person of the roster: units, start, orders, receivables and segments.

Each table of facts is first reduced to a few small rows per person.  These
are stacked and aggregated once, by company and person, instead of being joined
one after the other.  Orders are counted before they meet a person, so a
person who holds a tenth of all orders brings no more than one row for each cycle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterline.functions.clock import ts_lit
from rosterline.functions.sizing import broadcast_if_small
from rosterline.operators import bundles, measures

# What a stacked row can carry; a row carries one of them.
_UNIT = "struct<business_model:int,structure_code:int,first_cycle:int,recent:array<int>>"
_ACTIVITY = "struct<business_model:int,order_cycle:int,orders:bigint,last_order_date:timestamp>"
_TITLES = "struct<business_model:int,open_titles:bigint,overdue_titles:bigint>"
_PARTS = {"units": _UNIT, "activity": _ACTIVITY, "titles": _TITLES, "segment": "bigint"}


def _unit_rows(roster: DataFrame, first_cycles: DataFrame, recent: DataFrame) -> DataFrame:
    """A row for each unit of a person, with its recent cycles and the first cycle of the person code."""
    key = [*bundles.TENANT, "structure_level", "structure_code"]
    cycles = broadcast_if_small(recent.groupBy(*key).agg(F.collect_set("last_cycles").alias("recent")))
    people = roster.select(*key, "person_code", "person_id").distinct()
    return people.join(cycles, key, "left").join(first_cycles, "person_code", "left")


def _order_rows(orders: DataFrame, country_code: str, as_of) -> DataFrame:
    """Orders of each person and cycle up to ``as_of``; copies of an order count once."""
    key = ["company_id", "business_model_id", "person_id", "order_cycle"]
    known = orders.where((F.col("country_code") == country_code) & (F.col("order_date") <= ts_lit(as_of)))
    single = known.groupBy(*key, "order_uid").agg(F.max("order_date").alias("order_date"))
    return single.groupBy(*key).agg(F.count("*").alias("orders"), F.max("order_date").alias("last_order_date"))


def consultant_mart(roster: DataFrame, first_cycles: DataFrame, recent: DataFrame, orders: DataFrame, titles: DataFrame,
                    members: DataFrame, country: int, country_code: str, as_of) -> DataFrame:
    """The mart's rows, one per tenant and person of ``roster``.

    ``recent`` are the recent cycles of the units, ``members`` the current
    members of rules; a person's segments are those of the company, whatever
    the business model.  Repeated rows change the counts of receivables alone.
    """
    def part(rows: DataFrame, company: str, name: str, value: Column) -> DataFrame:
        parts = [(value if other == name else F.lit(None)).cast(kind).alias(other) for other, kind in _PARTS.items()]
        return rows.select(F.col(company).alias("company"), "person_id", *parts)

    open_titles = measures.open_titles_per_person(titles.where(F.col("country_code") == country_code), as_of)
    stacked = [
        part(_unit_rows(roster, first_cycles, recent), "company", "units", F.struct("business_model", "structure_code", "first_cycle", "recent")),
        part(_order_rows(orders, country_code, as_of), "company_id", "activity", F.struct("business_model_id", "order_cycle", "orders", "last_order_date")),
        part(open_titles, "company_id", "titles", F.struct("business_model_id", "open_titles", "overdue_titles")),
        part(members.where(F.col("country") == country), "company", "segment", F.col("subsegmentation_id")),
    ]
    people = stacked[0].unionByName(stacked[1]).unionByName(stacked[2]).unionByName(stacked[3]).groupBy("company", "person_id").agg(
        F.collect_list("units").alias("units"), F.collect_list("activity").alias("activity"), F.collect_list("titles").alias("titles"),
        F.sort_array(F.collect_set("segment")).alias("segments")).where(F.size("units") > 0)
    models = F.explode(F.array_distinct("units.business_model")).alias("business_model")
    mine = lambda name: F.filter(name, lambda row: row["business_model"] == F.col("business_model")).alias(name)
    rows = people.select("company", "person_id", "units", "activity", "titles", "segments", models).select(
        "company", "person_id", "business_model", "segments", mine("units"), mine("activity"), mine("titles"))
    recent_cycles = F.array_distinct(F.flatten(F.filter("units.recent", lambda cycles: cycles.isNotNull())))
    rows = rows.withColumn("recent_activity", F.filter("activity", lambda row: F.array_contains(recent_cycles, row["order_cycle"])))
    total = lambda array: F.aggregate(array, F.lit(0).cast("long"), lambda so_far, n: so_far + n)
    return rows.select(
        F.lit(country).alias("country"), "company", "business_model", "person_id",
        F.array_sort(F.array_distinct("units.structure_code")).alias("units"), F.array_min("units.first_cycle").alias("first_cycle"),
        total("activity.orders").alias("orders"), total("recent_activity.orders").alias("recent_orders"),
        F.array_max("activity.last_order_date").alias("last_order_date"),
        total("titles.open_titles").alias("open_titles"), total("titles.overdue_titles").alias("overdue_titles"), "segments")
