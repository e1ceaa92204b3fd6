"""Bounded per-candidate features that the built-in rules evaluate.

The list-shaped bundles (:mod:`rosterline.operators.bundles`) list every
order or title of a person in one array.  A house account can hold a large
share of all orders, so a job that evaluates rules must not build such
arrays.  These builders attach the same information as a few aggregated
columns instead: every aggregation is partial before its shuffle and every
attached list is bounded by the cycle look-back ``n``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.functions.clock import ts_lit
from rosterline.functions.sizing import broadcast_if_small
from rosterline.operators import bundles

TENANT = ["country", "company", "business_model"]
UNIT = TENANT + ["structure_level", "structure_code"]
ORDER_KEY = ["company_id", "country_code", "business_model_id", "person_id"]


def with_cycle_window(base: DataFrame, structure: DataFrame) -> DataFrame:
    """Attach ``cycle_start`` and ``cycle_end`` of each candidate's open unit cycle.

    ``structure`` may be the raw calendar or the calendar already linked to parents.
    """
    key = UNIT + ["operational_cycle"]
    windows = broadcast_if_small(
        structure.select(*key, "start_date", "end_date").distinct()
        .groupBy(*key)
        .agg(F.min("start_date").alias("cycle_start"), F.max("end_date").alias("cycle_end"))
        .join(base.select(*key).distinct(), key, "left_semi")
    )
    return base.join(windows, key, "left")


def profile_features(base: DataFrame, profiles: DataFrame, first_cycles: DataFrame,
                     recent: DataFrame, structure: DataFrame) -> DataFrame:
    """Profile, first cycle, recent unit cycles and the open cycle's dates per candidate.

    Rows without a profile or without recent cycles drop out, one row per
    profile row as in the index-history bundle.
    """
    out = bundles.attach_profile_and_cycles(base, profiles, first_cycles, recent)
    return with_cycle_window(out, structure)


def _window_cycles(recent: DataFrame) -> DataFrame:
    return recent.select(*UNIT, F.col("last_cycles").alias("order_cycle"))


def order_features(base: DataFrame, profiles: DataFrame, orders: DataFrame,
                   first_cycles: DataFrame, recent: DataFrame) -> DataFrame:
    """Profile, first cycle, recent cycles and order activity per candidate.

    Added columns: ``first_order_cycle`` and ``last_order_cycle`` over all of
    the person's orders, ``orders_in_window`` (distinct orders placed in the
    unit's recent cycles), ``cycles_with_orders``, ``window_cycles`` and
    ``window_floor`` and ``window_ceiling`` (the oldest and newest recent cycle).
    """
    out = bundles.attach_profile_and_cycles(base, profiles, first_cycles, recent)
    keys = out.select(
        F.col("company").alias("company_id"), "country_code",
        F.col("business_model").alias("business_model_id"), "person_id", *UNIT,
    ).distinct()
    person_keys = keys.select(*ORDER_KEY).distinct()
    # dealt anew by order, so that one person's many orders are counted in many tasks
    mine = orders.join(person_keys, ORDER_KEY, "left_semi").repartition("order_uid")
    per_cycle = mine.groupBy(*ORDER_KEY, "order_cycle").agg(
        F.countDistinct("order_uid").alias("cycle_orders")
    )
    span = per_cycle.groupBy(*ORDER_KEY).agg(
        F.min("order_cycle").alias("first_order_cycle"),
        F.max("order_cycle").alias("last_order_cycle"),
    )
    windowed = (
        keys.join(broadcast_if_small(_window_cycles(recent)), UNIT, "inner")
        .join(per_cycle, ORDER_KEY + ["order_cycle"], "left")
        .groupBy(*ORDER_KEY, *UNIT)
        .agg(
            F.coalesce(F.sum("cycle_orders"), F.lit(0)).alias("orders_in_window"),
            F.count("cycle_orders").alias("cycles_with_orders"),
            F.count("*").alias("window_cycles"),
            F.min("order_cycle").alias("window_floor"), F.max("order_cycle").alias("window_ceiling"),
        )
    )
    feats = windowed.join(span, ORDER_KEY, "left")
    feats = feats.select(*[F.col(c).alias(f"_f_{c}") for c in feats.columns])
    cond = [
        out["company"] == feats["_f_company_id"], out["country_code"] == feats["_f_country_code"],
        out["business_model"] == feats["_f_business_model_id"],
        out["person_id"] == feats["_f_person_id"],
    ] + [out[c] == feats[f"_f_{c}"] for c in UNIT]
    joined = out.join(feats, cond, "left")
    return joined.select(
        *out.columns,
        F.col("_f_first_order_cycle").alias("first_order_cycle"),
        F.col("_f_last_order_cycle").alias("last_order_cycle"),
        F.coalesce(F.col("_f_orders_in_window"), F.lit(0)).alias("orders_in_window"),
        F.coalesce(F.col("_f_cycles_with_orders"), F.lit(0)).alias("cycles_with_orders"),
        F.coalesce(F.col("_f_window_cycles"), F.lit(0)).alias("window_cycles"),
        F.col("_f_window_floor").alias("window_floor"), F.col("_f_window_ceiling").alias("window_ceiling"),
    )


def title_features(base: DataFrame, orders: DataFrame, titles: DataFrame, as_of) -> DataFrame:
    """Open and overdue receivables of each candidate's person, reached through candidate orders."""
    t = ts_lit(as_of)
    per_person = (
        bundles.candidate_titles(base, orders, titles)
        .where(F.col("paid") == F.lit(False))
        .groupBy(F.col("person_id").alias("_t_person_id"))
        .agg(
            F.count("*").alias("open_titles"),
            F.count(F.when(F.col("due_date") < t, 1)).alias("overdue_titles"),
        )
    )
    out = base.join(per_person, base["person_id"] == per_person["_t_person_id"], "left")
    return out.select(
        *base.columns,
        F.coalesce(F.col("open_titles"), F.lit(0)).alias("open_titles"),
        F.coalesce(F.col("overdue_titles"), F.lit(0)).alias("overdue_titles"),
    )


def index_activity(base: DataFrame, index: DataFrame, cycles: DataFrame | None = None) -> DataFrame:
    """Flag ``has_cycle_index``: the person has any index row for the open cycle.

    ``cycles`` (tenant, operational_cycle) narrows the index table before the
    shuffle; by default it is taken from the base.
    """
    key = TENANT + ["operational_cycle"]
    cycles = broadcast_if_small((base if cycles is None else cycles).select(*key).distinct())
    delivered = (
        index.join(cycles, key, "left_semi")
        .select(*key, F.col("consultant_code").alias("person_code"))
        .distinct()
        .withColumn("has_cycle_index", F.lit(True))
    )
    out = base.join(delivered, key + ["person_code"], "left")
    return out.select(*base.columns, F.coalesce(F.col("has_cycle_index"), F.lit(False)).alias("has_cycle_index"))
