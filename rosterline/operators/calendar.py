"""The sales calendar: units of the hierarchy, their cycles and parents.

``commercial_structure`` holds one row per unit and cycle with the cycle's
validity interval and a pointer to the parent unit.  A unit-cycle is usable
only when its parent has a row for the same cycle; orphans are dropped.

The table is a dimension (units x cycles), so its joins are planned as
broadcasts by AQE from the measured size; nothing here assumes it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterline.functions.clock import ts_lit

def distinct_units(structure: DataFrame) -> DataFrame:
    """Exact repeated unit-cycle rows collapse to one."""
    return structure.distinct()


def _parents(units: DataFrame) -> DataFrame:
    """Parent lookup: one row per unit-cycle key with its name."""
    return units.select(
        F.col("country").alias("p_country"),
        F.col("company").alias("p_company"),
        F.col("business_model").alias("p_business_model"),
        F.col("structure_level").alias("p_level"),
        F.col("structure_code").alias("p_code"),
        F.col("operational_cycle").alias("p_cycle"),
        F.col("structure_name").alias("parent_structure_name"),
    ).dropDuplicates(["p_country", "p_company", "p_business_model", "p_level", "p_code", "p_cycle"])


def _parent_condition(u: DataFrame, p: DataFrame) -> list[Column]:
    return [
        u["country"] == p["p_country"],
        u["company"] == p["p_company"],
        u["business_model"] == p["p_business_model"],
        u["parent_structure_level"] == p["p_level"],
        u["parent_structure_code"] == p["p_code"],
        u["operational_cycle"] == p["p_cycle"],
    ]


def unit_parent_link(structure: DataFrame, units: DataFrame | None = None) -> DataFrame:
    """Every distinct unit-cycle row joined to its parent row of the same cycle.

    ``units`` optionally narrows the child side (by country, level or date)
    before the join; the parent side always sees the whole calendar.
    """
    all_units = distinct_units(structure)
    child = all_units if units is None else units
    parents = _parents(all_units)
    joined = child.join(parents, _parent_condition(child, parents), "inner")
    return joined.select(
        "country", "company", "business_model", "structure_level", "structure_code",
        "structure_name", "parent_structure_level", "parent_structure_code",
        "parent_structure_name", "operational_cycle", "start_date", "end_date",
    )


def open_units(structure: DataFrame, country: int, level: int, as_of,
               linked: DataFrame | None = None) -> DataFrame:
    """Units of ``country`` at ``level`` whose cycle is open at ``as_of``.

    Open means ``start_date <= as_of <= end_date``; a null end date is never
    open.  A unit whose two cycles overlap at ``as_of`` gives two rows.
    ``linked`` is the whole calendar already joined to parents
    (:func:`unit_parent_link`), for callers that reuse it across queries.
    """
    t = ts_lit(as_of)
    cond = (
        (F.col("country") == country)
        & (F.col("structure_level") == level)
        & (F.col("start_date") <= t)
        & (F.col("end_date") >= t)
    )
    rows = linked.where(cond) if linked is not None else unit_parent_link(
        structure, distinct_units(structure).where(cond))
    return rows.select(
        "country", "company", "business_model", "structure_level", "structure_code",
        "structure_name", "parent_structure_level", "parent_structure_code",
        "parent_structure_name", "operational_cycle",
    )


def units_open_at(structure: DataFrame, country: int, level: int, instants: Sequence) -> DataFrame:
    """Unit cycles of ``country`` at ``level`` open at any of ``instants``, with those instants as ``open_at``.

    The instants are compared with each calendar row in place, so no join
    of instants with cycles takes place.
    """
    at = F.filter(F.array(*[ts_lit(t) for t in instants]), lambda t: t.between(F.col("start_date"), F.col("end_date")))
    units = distinct_units(structure).where((F.col("country") == country) & (F.col("structure_level") == level))
    return unit_parent_link(structure, units).select(
        "country", "company", "business_model", "structure_level", "structure_code", "operational_cycle", at.alias("open_at"),
    ).where(F.size("open_at") > 0).distinct()


def open_cycles(structure: DataFrame, country: int, level: int, as_of,
                linked: DataFrame | None = None) -> DataFrame:
    """Distinct (tenant, operational_cycle) pairs open at ``as_of``: a calendar-sized set."""
    return open_units(structure, country, level, as_of, linked).select(
        "country", "company", "business_model", "operational_cycle"
    ).distinct()


def recent_unit_cycles(structure: DataFrame, country: int, level: int, n: int, as_of,
                       tenant_scoped: bool = False, linked: DataFrame | None = None) -> DataFrame:
    """Latest ``n`` started cycles of each unit of ``country`` at ``level``.

    A cycle has started when ``start_date < as_of`` (strictly).  By default
    cycles are ranked per ``structure_code`` alone, so tenants that share a
    code compete for ranks (two tenants with cycles 7 and 6 rank 1, 1, 3, 3);
    ``tenant_scoped`` ranks within each tenant's own unit instead.  Ties share
    a rank.  The rank filter on a literal bound is planned as a partial
    per-group limit before the shuffle.
    """
    t = ts_lit(as_of)
    cond = (
        (F.col("country") == country)
        & (F.col("structure_level") == level)
        & (F.col("start_date") < t)
    )
    rows = linked.where(cond) if linked is not None else unit_parent_link(
        structure, distinct_units(structure).where(cond))
    started = rows.select(
        "country", "company", "business_model", "structure_level", "structure_code",
        "operational_cycle",
    ).distinct()
    part = (["country", "company", "business_model", "structure_level", "structure_code"]
            if tenant_scoped else ["structure_code"])
    w = Window.partitionBy(*part).orderBy(F.col("operational_cycle").desc())
    return (
        started.withColumn("rank_id", F.rank().over(w))
        .where(F.col("rank_id") <= n)
        .select(
            "country", "company", "business_model", "structure_level", "structure_code",
            F.col("operational_cycle").alias("last_cycles"),
            F.col("rank_id").cast("int").alias("rank_id"),
        )
    )


def unit_ancestry(structure: DataFrame) -> DataFrame:
    """Every unit-cycle paired with each ancestor reached through parent links.

    The walk is a repeated equi-join of the frontier with the parent-link
    table, one join per hierarchy level, so the number of iterations is the
    depth of the hierarchy, not the number of units.  A cycle in the parent
    links is reported as an error when a unit turns up among its own ancestors.
    """
    links = unit_parent_link(structure).select(
        "country", "company", "business_model", "operational_cycle",
        F.col("structure_level").alias("child_level"),
        F.col("structure_code").alias("child_code"),
        F.col("parent_structure_level").alias("ancestor_level"),
        F.col("parent_structure_code").alias("ancestor_code"),
    ).cache()
    key = ["country", "company", "business_model", "operational_cycle"]
    frontier = links.select(
        *key,
        F.col("child_level").alias("structure_level"),
        F.col("child_code").alias("structure_code"),
        "ancestor_level", "ancestor_code",
        F.lit(1).alias("depth"),
    )
    levels = [frontier]
    depth = 1
    while True:
        step = frontier.alias("f").join(
            links.alias("l"),
            [F.col(f"f.{k}") == F.col(f"l.{k}") for k in key]
            + [F.col("f.ancestor_level") == F.col("l.child_level"),
               F.col("f.ancestor_code") == F.col("l.child_code")],
            "inner",
        ).select(
            *[F.col(f"f.{k}").alias(k) for k in key],
            F.col("f.structure_level").alias("structure_level"),
            F.col("f.structure_code").alias("structure_code"),
            F.col("l.ancestor_level").alias("ancestor_level"),
            F.col("l.ancestor_code").alias("ancestor_code"),
            (F.col("f.depth") + 1).alias("depth"),
        ).cache()
        if step.isEmpty():
            step.unpersist()
            break
        depth += 1
        own = (F.col("ancestor_level") == F.col("structure_level")) & (F.col("ancestor_code") == F.col("structure_code"))
        if not step.where(own).isEmpty():
            raise ValueError(f"parent links form a cycle of {depth} units")
        levels.append(step)
        frontier = step
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    return out.select(
        "country", "company", "business_model", "structure_level", "structure_code",
        "operational_cycle", "ancestor_level", "ancestor_code",
        F.col("depth").cast("int").alias("depth"),
    )
