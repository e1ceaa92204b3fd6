"""Measures behind the segments and data-quality checks over the fact tables.

All of these are single-pass aggregations with partial (map-side)
aggregation, so a hot key such as a house account that holds a large share
of the orders contributes one partial row per map task to the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterline.functions.clock import ts_lit


def orders_per_person_cycle(orders: DataFrame) -> DataFrame:
    """Distinct orders, first and last order date per person and order cycle."""
    key = ["company_id", "country_code", "business_model_id", "person_id", "order_cycle"]
    per_order = orders.groupBy(*key, "order_uid").agg(
        F.min("order_date").alias("_first"), F.max("order_date").alias("_last")
    )
    return per_order.groupBy(*key).agg(
        F.count("*").alias("orders"),
        F.min("_first").alias("first_order_date"),
        F.max("_last").alias("last_order_date"),
    )


def open_titles_per_person(titles: DataFrame, as_of) -> DataFrame:
    """Unpaid receivables, overdue ones and the oldest due date per person key."""
    t = ts_lit(as_of)
    return (
        titles.where(F.col("paid") == F.lit(False))
        .groupBy("company_id", "country_code", "business_model_id", "person_id")
        .agg(
            F.count("*").alias("open_titles"),
            F.count(F.when(F.col("due_date") < t, 1)).alias("overdue_titles"),
            F.min("due_date").alias("oldest_open_due"),
        )
    )


def orphan_debit_titles(titles: DataFrame, orders: DataFrame) -> DataFrame:
    """Receivables whose order_uid matches no order; every occurrence is kept."""
    return titles.join(orders.select("order_uid").distinct(), "order_uid", "left_anti").select(
        *titles.columns
    )


def index_corrections(index: DataFrame) -> DataFrame:
    """Index keys delivered with at least two distinct non-null values."""
    key = ["country", "company", "business_model", "consultant_code", "operational_cycle",
           "index_code"]
    return (
        index.groupBy(*key)
        .agg(
            F.countDistinct("index_value").alias("distinct_values"),
            F.min("index_value").alias("min_value"),
            F.max("index_value").alias("max_value"),
            F.count("*").alias("rows"),
        )
        .where(F.col("distinct_values") >= 2)
    )


def index_value_quantiles_approx(index: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of each index per country and cycle.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so the
    aggregate is partial before the shuffle; its rank error is ``1/accuracy``
    of the group size.
    """
    q = F.percentile_approx("index_value", [0.5, 0.9], accuracy)
    return (
        index.where(F.col("index_value").isNotNull())
        .groupBy("country", "index_code", "operational_cycle")
        .agg(q.alias("_q"), F.count("index_value").alias("values"))
        .select(
            "country", "index_code", "operational_cycle",
            F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), "values",
        )
    )


def buyers_per_cycle_approx(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct buying people per company, country code and order cycle."""
    return orders.groupBy("company_id", "country_code", "order_cycle").agg(
        F.approx_count_distinct("person_id", rsd).cast("double").alias("approx_buyers")
    )


def cohort_order_retention(orders: DataFrame, cohorts: DataFrame, cycles: DataFrame) -> DataFrame:
    """Share of each start-cycle cohort that orders in its first cycle and in every later one.

    ``orders`` are those of one country, ``cohorts`` has one row per
    ``person_id`` with its ``cohort_cycle``, and ``cycles`` the country's
    distinct ``operational_cycle`` values, which are few.
    """
    steps = cycles.select(
        F.col("operational_cycle").alias("order_cycle"),
        F.row_number().over(Window.orderBy("operational_cycle")).alias("step"),
        F.count("*").over(Window.partitionBy()).cast("int").alias("steps"))
    sizes = cohorts.groupBy("cohort_cycle").agg(F.count("*").alias("people"))
    later = sizes.join(steps.withColumnRenamed("order_cycle", "cohort_cycle"), "cohort_cycle").select(
        "cohort_cycle", "people", F.col("step").alias("start"), F.explode(F.sequence("step", "steps")).alias("step"))
    bought = orders.select("person_id", "order_cycle").distinct().join(cohorts, "person_id").groupBy(
        "cohort_cycle", "order_cycle").agg(F.count("*").alias("buyers"))
    buyers = F.coalesce("buyers", F.lit(0))
    return later.join(steps, "step").join(bought, ["cohort_cycle", "order_cycle"], "left").select(
        "cohort_cycle", "order_cycle", (F.col("step") - F.col("start")).alias("cycles_since"), "people",
        buyers.alias("buyers"), (buyers / F.col("people")).alias("share"))


def row_count(df: DataFrame) -> DataFrame:
    """One row holding the number of rows of ``df``, repeats and nulls included."""
    return df.agg(F.count(F.lit(1)).cast("long").alias("row_count"))


def segment_entry_effect(spells: DataFrame, orders: DataFrame, days: int, as_of) -> DataFrame:
    """Orders of people in the ``days`` before and after they entered each segment.

    ``spells`` are membership spells and ``orders`` the orders of the same
    country; business models do not matter.  Only entries whose whole window lies
    between the first order and ``as_of`` count, so that both halves are
    complete.  An order in the windows of several entries counts for each.
    """
    window, entry = F.expr(f"INTERVAL {days * 24} HOURS"), ["country", "company", "subsegmentation_id", "person_id", "entered_at"]
    first = orders.agg(F.min("order_date").alias("first_order"))  # one row
    entries = spells.groupBy(*entry).agg(F.count("*").alias("entries")).join(F.broadcast(first), F.col("entered_at") - window >= F.col("first_order"))
    entries = entries.where(F.col("entered_at") + window <= ts_lit(as_of)).select(*entry, "entries")
    # dealt by order first, so that copies meet in many tasks however many orders one person has
    bought = orders.groupBy(F.col("company_id").alias("company"), "person_id", "order_uid").agg(F.min("order_date").alias("order_date"))
    around = (F.col("order_date") >= F.col("entered_at") - window) & (F.col("order_date") < F.col("entered_at") + window)
    near = entries.join(bought, ["company", "person_id"]).where(around)
    counts = near.groupBy(*entry).agg(F.count_if(F.col("order_date") < F.col("entered_at")).alias("before"), F.count("*").alias("around"))
    counted = entries.join(counts, entry, "left").fillna(0, ["before", "around"])
    return counted.groupBy("country", "company", "subsegmentation_id").agg(
        F.sum("entries").alias("entries"), F.countDistinct("person_id").alias("people"),
        F.sum(F.col("entries") * F.col("before")).alias("orders_before"),
        F.sum(F.col("entries") * (F.col("around") - F.col("before"))).alias("orders_after"))


def unit_sales_report(orders: DataFrame, relations: DataFrame, brm_person: DataFrame, ancestry: DataFrame, country: int) -> DataFrame:
    """Orders and sellers of every unit and cycle, at the units where sellers were when they ordered.

    ``orders`` and ``relations`` are those of the country, ``ancestry`` has each unit
    cycle with its ancestors.  An order belongs to the units of its seller's newest relation
    at the time, whatever its status, and to all units above them.  Orders without one go to level 0, code 0.
    """
    seller = ["company", "business_model", "person_id"]
    people = brm_person.select("brm_person_uid", F.col("person_uid").alias("person_id")).distinct()
    placed = relations.where("created_at is not null").join(people, "brm_person_uid").groupBy(*seller, "created_at").agg(
        F.array_sort(F.collect_set(F.struct("structure_level", "structure_code"))).alias("units"))
    placed = placed.select(*seller, "units", F.col("created_at").alias("since"),
                           F.lead("created_at").over(Window.partitionBy(*seller).orderBy("created_at")).alias("until"))
    bought = orders.select(F.col("company_id").alias("company"), F.col("business_model_id").alias("business_model"),
                           "person_id", "order_uid", "order_cycle", "order_date").distinct()
    at_the_time = [bought[c] == placed[c] for c in seller] + [
        bought["order_date"] >= placed["since"], placed["until"].isNull() | (bought["order_date"] < placed["until"])]
    nowhere = F.array(F.struct(F.lit(0).alias("structure_level"), F.lit(0).alias("structure_code")))
    # One row per seller, cycle and place; units above are found once for each place, not for each order.
    sales = bought.join(placed, at_the_time, "left").groupBy(
        *[bought[c] for c in seller], "order_cycle", F.coalesce("units", nowhere).alias("units")).agg(F.count("*").alias("orders"))
    place = ["company", "business_model", "order_cycle", "units"]
    own = sales.select(*place).distinct().select(*place, F.inline("units"))
    above = own.join(ancestry.select("company", "business_model", F.col("operational_cycle").alias("order_cycle"),
                                     "structure_level", "structure_code", "ancestor_level", "ancestor_code"),
                     ["company", "business_model", "order_cycle", "structure_level", "structure_code"])
    above = above.select(*place, F.col("ancestor_level").alias("structure_level"), F.col("ancestor_code").alias("structure_code"))
    credited = own.unionByName(above).distinct().withColumnsRenamed({c: f"_{c}" for c in place})
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in place]
    unit = ["company", "business_model", "structure_level", "structure_code", "order_cycle"]
    by_seller = sales.join(credited, same).groupBy(*unit, "person_id").agg(F.sum("orders").alias("orders"))
    return by_seller.groupBy(*unit).agg(F.sum("orders").alias("orders"), F.count("person_id").alias("sellers")).select(
        F.lit(country).alias("country"), *unit, "orders", "sellers")
