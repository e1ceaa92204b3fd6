"""The rule catalog: categories, segmentations and their rules.

A category (ACTIVES, ORDERS ...) contains segmentations of a tenant, which
contain rules ("subsegmentations").  A rule carries the name of the method
that evaluates it, an optional schedule (period, multiple) and an optional
performance target (index code and value).  The catalog is a small
dimension; it is joined to the roster by tenant with a size-checked
broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.functions import countries as C
from rosterline.functions.sizing import DEFAULT_BROADCAST_ROWS, broadcast_if_small

# Segmentations of this type are the ones the engine evaluates.
ENGINE_SEGMENTATION_TYPE = 1

RULE_COLUMNS = (
    "country", "company", "business_model", "segmentation_uid", "segmentation_id",
    "subsegmentation_uid", "subsegmentation_id", "index_code", "index_value",
    "subsegmentation_function",
)

CANDIDATE_COLUMNS = (
    "country", "company", "business_model", "person_id", "subsegmentation_uid",
    "subsegmentation_id", "subsegmentation_function", "segmentation_uid", "segmentation_id",
    "operational_cycle", "person_code", "structure_level", "structure_code", "index_code",
    "index_value", "country_code",
)


def category_by_name(categories: DataFrame, name: str) -> DataFrame:
    """Categories whose name equals ``name`` exactly (case and spaces matter)."""
    return categories.where(F.col("segmentationcategory_name") == F.lit(name))


def _engine_segmentations(segmentations: DataFrame, country: int) -> DataFrame:
    return segmentations.where(
        (F.col("country") == country) & (F.col("segmentation_type") == ENGINE_SEGMENTATION_TYPE)
    )


def _rule_select(joined: DataFrame, with_schedule: bool) -> DataFrame:
    cols = [F.col(c) for c in RULE_COLUMNS]
    if with_schedule:
        cols += [F.col("execution_period"), F.col("execution_multiple")]
    return joined.select(*cols)


def rules_by_category(segmentations: DataFrame, rules: DataFrame, categories: DataFrame,
                      country: int, category: str, multiple: bool = False,
                      period: int = 0) -> DataFrame:
    """Scheduled type-1 rules of a country and category.

    A rule qualifies when it has a method, its ``execution_multiple`` flag is
    set and equals ``multiple``, and, only when ``period > 0``, its
    ``execution_period`` equals ``period``.
    """
    cat_ids = category_by_name(categories, category).select("segmentationcategory_id")
    segs = _engine_segmentations(segmentations, country).join(
        cat_ids, "segmentationcategory_id", "left_semi"
    )
    cond = (
        F.col("subsegmentation_function").isNotNull()
        & F.col("execution_multiple").isNotNull()
        & (F.col("execution_multiple") == F.lit(bool(multiple)))
    )
    if period and period > 0:
        cond = cond & (F.col("execution_period") == F.lit(int(period)))
    picked = rules.where(cond).join(
        segs.select("country", "company", "business_model", "segmentation_uid", "segmentation_id"),
        "segmentation_uid", "inner",
    )
    return _rule_select(picked, with_schedule=True)


def category_segments(segmentations: DataFrame, rules: DataFrame, categories: DataFrame,
                      country: int, category: str) -> DataFrame:
    """(country, company, subsegmentation_id) of a category's type-1 rules, whatever their schedule."""
    cat_ids = category_by_name(categories, category).select("segmentationcategory_id")
    segs = _engine_segmentations(segmentations, country).join(cat_ids, "segmentationcategory_id", "left_semi")
    return rules.join(segs, "segmentation_uid").select("country", "company", "subsegmentation_id").distinct()


def rule_by_id(segmentations: DataFrame, rules: DataFrame, country: int,
               subsegmentation_id: int) -> DataFrame:
    """One type-1 rule of a country by id, whatever its category and schedule."""
    picked = rules.where(
        (F.col("subsegmentation_id") == F.lit(int(subsegmentation_id)))
        & F.col("subsegmentation_function").isNotNull()
    ).join(
        _engine_segmentations(segmentations, country).select(
            "country", "company", "business_model", "segmentation_uid", "segmentation_id"
        ),
        "segmentation_uid", "inner",
    )
    return _rule_select(picked, with_schedule=False)


def candidates(roster: DataFrame, rules: DataFrame, countries=None,
               rule_count: int | None = None) -> DataFrame:
    """Every roster row paired with every rule of the same tenant, plus the country code.

    The rule side is a catalog slice of a few rules per tenant; it is
    broadcast after a size check, so the pairing never shuffles the roster.
    ``rule_count`` passes a count already taken (e.g. by the rule check).
    """
    r = rules.select(
        "country", "company", "business_model", "subsegmentation_uid", "subsegmentation_id",
        "subsegmentation_function", "segmentation_uid", "segmentation_id", "index_code",
        "index_value",
    )
    if rule_count is None:
        r = broadcast_if_small(r)
    elif rule_count <= DEFAULT_BROADCAST_ROWS:
        r = F.broadcast(r)
    joined = roster.join(r, ["country", "company", "business_model"], "inner")
    return joined.select(
        *[c for c in CANDIDATE_COLUMNS if c != "country_code"],
        C.country_code_column("country", countries).alias("country_code"),
    ).distinct()


def conform_rule_catalog(segmentations: DataFrame, rules: DataFrame,
                         categories: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rules into valid ones (segmentation and category exist) and quarantined ones.

    Returns ``(valid, quarantine)``; quarantine rows carry ``failed_check``.
    """
    segs = segmentations.select(
        "segmentation_uid", "segmentation_id", "segmentation_type", "segmentationcategory_id",
        "country", "company", "business_model",
    ).dropDuplicates(["segmentation_uid"])
    cats = categories.select(
        "segmentationcategory_id", F.lit(True).alias("_category_found")
    ).dropDuplicates(["segmentationcategory_id"])
    seg_found = segs.withColumn("_segmentation_found", F.lit(True))
    joined = rules.join(seg_found, "segmentation_uid", "left").join(
        cats, "segmentationcategory_id", "left"
    )
    check = (
        F.when(F.col("_segmentation_found").isNull(), F.lit("missing_segmentation"))
        .when(F.col("_category_found").isNull(), F.lit("missing_category"))
    )
    joined = joined.withColumn("failed_check", check)
    out_cols = [
        "subsegmentation_uid", "segmentation_uid", "subsegmentation_id", "subsegmentation_function",
        "execution_period", "execution_multiple", "index_code", "index_value", "segmentation_id",
        "segmentation_type", "segmentationcategory_id", "country", "company", "business_model",
    ]
    valid = joined.where(F.col("failed_check").isNull()).select(*out_cols)
    quarantine = joined.where(F.col("failed_check").isNotNull()).select(
        *rules.columns, "failed_check"
    )
    return valid, quarantine
