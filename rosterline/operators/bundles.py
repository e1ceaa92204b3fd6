"""Rule-input bundles: the base with performance, profile, order and title data attached.

The base is one row per candidate (roster person x rule) with its stored
state.  Each bundle attaches what one family of rules reads:

* index bundle: this cycle's index row for the rule's index code;
* index-history bundle: profile, all index rows, first cycle, recent cycles;
* order bundle: profile, all orders, first cycle, recent cycles;
* title bundle: receivables of the candidates' orders, per person.

Lists are built once per person (or unit) and then joined to the base, so a
person with several rules is aggregated once, and the fact tables are
narrowed to the candidates with a semi join before anything is grouped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.functions.sizing import broadcast_if_small

TENANT = ["country", "company", "business_model"]
ORDER_COLUMNS = ("country_code", "company_id", "business_model_id", "person_id", "order_number",
                 "order_uid", "order_date", "order_cycle", "status_id")
TITLE_COLUMNS = ("company_id", "country_code", "business_model_id", "person_id", "order_uid",
                 "due_date", "paid")


def index_bundle(base: DataFrame, index: DataFrame, cycles: DataFrame | None = None) -> DataFrame:
    """Base rows with a target index code, joined to this cycle's index rows of that code.

    Rows without a matching index row drop out; several matches (late
    corrections, repeats) give several rows.  The index table is first
    narrowed to the open (tenant, cycle) pairs, a set bounded by the
    calendar, so only the open cycles are shuffled.  ``cycles`` supplies that
    set (e.g. from the open units); by default it is taken from the base.
    """
    b = base.where(F.col("index_code").isNotNull())
    if cycles is None:
        cycles = b.select(*TENANT, "operational_cycle")
    cycles = broadcast_if_small(cycles.select(*TENANT, "operational_cycle").distinct())
    idx = index.join(cycles, TENANT + ["operational_cycle"], "left_semi").select(
        *[F.col(c).alias(f"_i_{c}") for c in TENANT],
        F.col("consultant_code").alias("_i_code"),
        F.col("operational_cycle").alias("_i_cycle"),
        F.col("index_code").alias("_i_index_code"),
        F.struct("index_code", "index_value", "operational_cycle").alias("consultant_index"),
    )
    cond = [b[c] == idx[f"_i_{c}"] for c in TENANT] + [
        b["person_code"] == idx["_i_code"],
        b["operational_cycle"] == idx["_i_cycle"],
        b["index_code"] == idx["_i_index_code"],
    ]
    return b.join(idx, cond, "inner").select(*base.columns, "consultant_index")


def profile_struct(profiles: DataFrame) -> DataFrame:
    """Profile rows keyed by person_id with the rule-input ``person`` struct."""
    return profiles.select(
        F.col("person_id").alias("_p_person_id"),
        F.struct(
            F.col("person_id"), F.col("country_id").alias("country"),
            F.col("business_model_id").alias("business_model"), F.col("birthday"),
            F.col("gender_id"), F.col("registration_status_id"), F.col("registration_substatus_id"),
        ).alias("person"),
    )


def candidate_profiles(base: DataFrame, profiles: DataFrame) -> DataFrame:
    """Profile records of the base's people, renamed to the rule-input shape."""
    people = base.select("person_id").distinct()
    return (
        profiles.join(people, "person_id", "left_semi")
        .select(
            "person_id", F.col("country_id").alias("country"),
            F.col("business_model_id").alias("business_model"), "birthday", "gender_id",
            "registration_status_id", "registration_substatus_id",
        )
        .distinct()
    )


def empty_like(df: DataFrame) -> DataFrame:
    """No rows, same schema: the neutral result for a bundle a run does not need."""
    return df.where(F.lit(False))


def with_default_start_cycle(bundle: DataFrame) -> DataFrame:
    """Opt-in default for a missing first cycle: ``start_cycle = (0, 0)`` instead of null."""
    default = F.struct(F.lit(0).cast("bigint").alias("person_code"), F.lit(0).alias("first_cycle"))
    return bundle.withColumn("start_cycle", F.coalesce(F.col("start_cycle"), default))


def start_cycles(first_cycles: DataFrame) -> DataFrame:
    """``start_cycle`` struct keyed by person_code."""
    return first_cycles.select(
        F.col("person_code").alias("_s_person_code"),
        F.struct("person_code", "first_cycle").alias("start_cycle"),
    )


def unit_cycle_lists(recent: DataFrame) -> DataFrame:
    """Recent cycles per (tenant, level, code) as a ``cycles`` array; at most n per unit."""
    return recent.groupBy(
        F.col("country").alias("_u_country"), F.col("company").alias("_u_company"),
        F.col("business_model").alias("_u_business_model"),
        F.col("structure_level").alias("_u_level"), F.col("structure_code").alias("_u_code"),
    ).agg(F.collect_list(F.struct("last_cycles", "rank_id")).alias("cycles"))


def attach_profile_and_cycles(b: DataFrame, profiles: DataFrame, first_cycles: DataFrame,
                              recent: DataFrame) -> DataFrame:
    """Attach ``person`` (inner, one row per profile), ``start_cycle`` (left) and ``cycles`` (inner).

    A person with several profile rows, equal ones included, has a row for each.  The unit
    cycle lists are a calendar-sized set, broadcast after a size check.
    """
    prof = profile_struct(profiles)
    out = b.join(prof, b["person_id"] == prof["_p_person_id"], "inner").drop("_p_person_id")
    sc = start_cycles(first_cycles)
    out = out.join(sc, out["person_code"] == sc["_s_person_code"], "left").drop("_s_person_code")
    cyc = broadcast_if_small(unit_cycle_lists(recent))
    cond = [
        out["country"] == cyc["_u_country"], out["company"] == cyc["_u_company"],
        out["business_model"] == cyc["_u_business_model"],
        out["structure_level"] == cyc["_u_level"], out["structure_code"] == cyc["_u_code"],
    ]
    return out.join(cyc, cond, "inner").drop(*[c for c in cyc.columns if c.startswith("_u_")])


def index_history_bundle(base: DataFrame, profiles: DataFrame, index: DataFrame,
                         first_cycles: DataFrame, recent: DataFrame) -> DataFrame:
    """Profile, whole index history, first cycle and recent unit cycles per candidate.

    The index history is collected once per (tenant, person code) after a
    semi join to the candidates; its length is bounded by cycles x codes.
    """
    b = base.where(F.col("index_code").isNotNull())
    people = b.select(*TENANT, F.col("person_code").alias("consultant_code")).distinct()
    hist = (
        index.join(people, TENANT + ["consultant_code"], "left_semi")
        .groupBy(*[F.col(c).alias(f"_h_{c}") for c in TENANT],
                 F.col("consultant_code").alias("_h_code"))
        .agg(F.collect_list(F.struct("index_code", "index_value", "operational_cycle"))
             .alias("consultant_index"))
    )
    out = attach_profile_and_cycles(b, profiles, first_cycles, recent)
    cond = [out[c] == hist[f"_h_{c}"] for c in TENANT] + [out["person_code"] == hist["_h_code"]]
    out = out.join(hist, cond, "inner")
    return out.select(
        "person_id", "subsegmentation_uid", "subsegmentation_id", "operational_cycle",
        "person_code", "structure_code", "index_code", "index_value", "current", "person",
        "consultant_index", "start_cycle", "cycles",
    )


def _order_key_of_base(base: DataFrame) -> DataFrame:
    return base.select(
        F.col("company").alias("company_id"), "country_code",
        F.col("business_model").alias("business_model_id"), "person_id",
    ).distinct()


def candidate_orders(base: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct orders of the base's people, matched on company, country code, model and person.

    A semi join: each order appears once however many rules its person has.
    Text is compared exactly and a null business model never matches.  The
    matches are dealt anew by order, since one house account can hold a tenth of all.
    """
    keys = _order_key_of_base(base)
    return orders.select(*ORDER_COLUMNS).join(
        keys, ["company_id", "country_code", "business_model_id", "person_id"], "left_semi"
    ).select(*ORDER_COLUMNS).repartition("order_uid").distinct()


def order_bundle(base: DataFrame, profiles: DataFrame, orders: DataFrame,
                 first_cycles: DataFrame, recent: DataFrame) -> DataFrame:
    """Profile, all orders, first cycle and recent unit cycles per candidate.

    Orders are collected once per person key after the semi join, then
    attached to every rule row of that person; a person without orders gets
    an empty array.
    """
    key = ["company_id", "country_code", "business_model_id", "person_id"]
    per_person = candidate_orders(base, orders).groupBy(
        *[F.col(c).alias(f"_o_{c}") for c in key]
    ).agg(F.collect_list(F.struct(*ORDER_COLUMNS)).alias("orders"))
    out = attach_profile_and_cycles(base, profiles, first_cycles, recent)
    cond = [
        out["company"] == per_person["_o_company_id"],
        out["country_code"] == per_person["_o_country_code"],
        out["business_model"] == per_person["_o_business_model_id"],
        out["person_id"] == per_person["_o_person_id"],
    ]
    out = out.join(per_person, cond, "left")
    empty = F.array().cast("array<struct<country_code:string,company_id:int,business_model_id:int,"
                           "person_id:string,order_number:bigint,order_uid:string,order_date:timestamp,"
                           "order_cycle:int,status_id:int>>")
    return out.select(
        "person_id", "subsegmentation_uid", "subsegmentation_id", "operational_cycle",
        "person_code", "structure_code", "current", "person",
        F.coalesce(F.col("orders"), empty).alias("orders"), "start_cycle", "cycles",
    )


def candidate_titles(base: DataFrame, orders: DataFrame, titles: DataFrame) -> DataFrame:
    """Title rows belonging to a candidate order (identical titles kept)."""
    order_keys = candidate_orders(base, orders).select(
        "company_id", "country_code", "business_model_id", "person_id", "order_uid"
    ).distinct()
    return titles.select(*TITLE_COLUMNS).join(
        order_keys, ["company_id", "country_code", "business_model_id", "person_id", "order_uid"],
        "left_semi",
    )


def title_bundle(base: DataFrame, orders: DataFrame, titles: DataFrame) -> DataFrame:
    """Every base row with the receivables of its person's candidate orders.

    Titles are listed per ``person_id`` whatever their tenant, paid or not;
    a row with none gets an empty array and is kept.
    """
    per_person = candidate_titles(base, orders, titles).groupBy(
        F.col("person_id").alias("_t_person_id")
    ).agg(F.collect_list(F.struct(*TITLE_COLUMNS)).alias("titles"))
    out = base.join(per_person, base["person_id"] == per_person["_t_person_id"], "left")
    empty = F.array().cast("array<struct<company_id:int,country_code:string,business_model_id:int,"
                           "person_id:string,order_uid:string,due_date:timestamp,paid:boolean>>")
    return out.select(
        "person_id", "subsegmentation_uid", "subsegmentation_id", "operational_cycle",
        "person_code", "structure_code", "country_code", "current",
        F.coalesce(F.col("titles"), empty).alias("titles"),
    )


def orders_with_titles(cand_orders: DataFrame, titles: DataFrame) -> DataFrame:
    """Each candidate order with each of its titles, or one row of nulls when it has none."""
    key = ["company_id", "country_code", "business_model_id", "person_id", "order_uid"]
    t = titles.select(*key, "due_date", "paid")
    return cand_orders.join(t, key, "left").select(
        "order_uid", "person_id", "company_id", "country_code", "business_model_id",
        "order_cycle", "status_id", "due_date", "paid",
    )

