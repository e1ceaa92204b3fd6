"""Who is in which unit: relation versions, the current roster and derived counts.

``business_relation`` keeps every version of a person's assignment to a
unit.  The roster of a run is the set of people whose newest eligible
version places them in a unit with an open cycle.

The newest-version step ranks per (tenant, relation id) and keeps rank 1 with
ties.  A rank filter on a literal bound is planned with a partial per-group
limit before the shuffle, so a relation id with many versions does not ship
all of them to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterline.functions import countries as C
from rosterline.functions.sizing import broadcast_if_small
from rosterline.operators import calendar

ROLE_CONSULTANT = 1
FUNCTION_CONSULTANT = 1
# Status codes of a relation version: 2 and 4 end eligibility, 3 is active.
EXCLUDED_STATUSES = (2, 4)
ACTIVE_STATUS = 3
TERMINATED_STATUS = 4

def _consultant_relations(relations: DataFrame, country: int) -> DataFrame:
    return relations.where(
        (F.col("country") == country)
        & (F.col("role") == ROLE_CONSULTANT)
        & (F.col("function") == FUNCTION_CONSULTANT)
    )


def newest_versions(relations: DataFrame) -> DataFrame:
    """Rank-1 versions per (tenant, brm_person_uid) by created_at, nulls newest, ties kept."""
    w = Window.partitionBy("country", "company", "business_model", "brm_person_uid").orderBy(
        F.col("created_at").desc_nulls_first()
    )
    return relations.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") == 1).drop("_rank")


def eligible_newest(relations: DataFrame, country: int) -> DataFrame:
    """Rank-1 consultant versions that are still eligible (status not 2, 4 or null), repeats kept."""
    newest = newest_versions(_consultant_relations(relations, country))
    return newest.where(
        F.col("business_status_code").isNotNull()
        & ~F.col("business_status_code").isin(*EXCLUDED_STATUSES)
    )


def latest_relations(relations: DataFrame, country: int) -> DataFrame:
    """Each person's newest role-1 function-1 version per tenant, if still eligible.

    Versions under other roles or functions are ignored entirely.  When the
    newest version has status 2, 4 or null the person has no row, even if an
    older version was eligible.  Exact repeated rows appear once: they are
    collapsed before ranking (a partially aggregated de-duplication), because
    copies tie at rank 1 and would otherwise all reach one ranking task.
    """
    return eligible_newest(_consultant_relations(relations, country).distinct(), country)


def person_mapping(brm_person: DataFrame) -> DataFrame:
    """Relation id to person id; exact repeats collapse.

    Hash-partitioned by the relation id first, so the de-duplication and the
    join on the relation id share one shuffle.
    """
    return brm_person.select("brm_person_uid", "person_uid").repartition("brm_person_uid").distinct()


def _placed_people(relations: DataFrame, brm_person: DataFrame, country: int, level: int) -> DataFrame:
    """Newest eligible relations at a hierarchy level, with the person each belongs to."""
    needed = relations.select(
        "country", "company", "business_model", "brm_person_uid", "structure_level",
        "structure_code", "person_code", "business_status_code", "role", "function", "created_at",
    )
    latest = eligible_newest(_consultant_relations(needed, country).distinct(), country).where(
        F.col("structure_level") == level
    )
    return latest.join(person_mapping(brm_person), "brm_person_uid", "inner")


def current_roster(relations: DataFrame, brm_person: DataFrame, structure: DataFrame,
                   country: int, as_of, countries=None, linked: DataFrame | None = None) -> DataFrame:
    """People whose newest eligible relation is in a unit with an open cycle.

    The cycle comes from the open unit, so a unit with two open cycles gives
    two rows per person.  Ranking before the mapping join gives the same rows
    as ranking after it, because the mapping depends only on the ranking key.
    ``linked`` optionally supplies the calendar already joined to parents.
    """
    level = C.roster_level(country, countries)
    return roster_of_units(relations, brm_person, calendar.open_units(structure, country, level, as_of, linked), country, countries)


def roster_of_units(relations: DataFrame, brm_person: DataFrame, units: DataFrame, country: int, countries=None) -> DataFrame:
    """People whose newest eligible relation is in one of ``units``, with the cycle of each unit row.

    ``units`` has the tenant, level, code and operational_cycle, such as the
    unit cycles open at several instants.
    """
    key = ["country", "company", "business_model", "structure_level", "structure_code"]
    level = C.roster_level(country, countries)
    return _placed_people(relations, brm_person, country, level).join(
        broadcast_if_small(units.select(*key, "operational_cycle")), key
    ).select(*key, "person_code", F.col("person_uid").alias("person_id"), "operational_cycle").distinct()


def relations_of_unit_members(relations: DataFrame, country: int, company: int,
                              business_model: int, structure_level: int,
                              structure_code: int) -> DataFrame:
    """All consultant versions of people who were ever assigned to one unit of a tenant."""
    tenant = relations.where(
        (F.col("country") == country) & (F.col("company") == company)
        & (F.col("business_model") == business_model)
        & (F.col("role") == ROLE_CONSULTANT) & (F.col("function") == FUNCTION_CONSULTANT)
    )
    members = tenant.where(
        (F.col("structure_level") == structure_level) & (F.col("structure_code") == structure_code)
    ).select("brm_person_uid").distinct()
    return tenant.join(members, "brm_person_uid", "left_semi").select(*relations.columns).distinct()


def first_cycle_by_person(relations: DataFrame, country: int) -> DataFrame:
    """Lowest active cycle per person code, excluding anyone ever terminated.

    Termination (status 4) counts in any country, tenant, role or function,
    so the anti-join side is not narrowed by country.
    """
    terminated = relations.where(F.col("business_status_code") == TERMINATED_STATUS).select(
        "brm_person_uid"
    ).distinct()
    active = relations.where(
        (F.col("business_status_code") == ACTIVE_STATUS)
        & (F.col("country") == country)
        & F.col("person_code").isNotNull()
    )
    return (
        active.join(terminated, "brm_person_uid", "left_anti")
        .groupBy("person_code")
        .agg(F.min("cycle").alias("first_cycle"))
    )


def hierarchy_start_cycle(hierarchy: DataFrame, persons: DataFrame, person_country_id: int) -> DataFrame:
    """Distinct non-null recommended-hierarchy start cycles of a country id's people.

    ``hierarchy`` has (person_id, sales_hierarchy_cycle) and ``persons`` has
    (person_id, country_id).  A person can have several rows.
    """
    people = persons.where(F.col("country_id") == person_country_id).select("person_id").distinct()
    return (
        hierarchy.where(F.col("sales_hierarchy_cycle").isNotNull())
        .join(people, "person_id", "left_semi")
        .select("person_id", "sales_hierarchy_cycle")
        .distinct()
    )


def roster_without_profile(roster: DataFrame, profiles: DataFrame) -> DataFrame:
    """Roster rows whose person has no profile row; they drop out of profile-based bundles."""
    return roster.join(profiles.select("person_id").distinct(), "person_id", "left_anti").select(
        "country", "company", "business_model", "structure_level", "structure_code", "person_id",
        "operational_cycle",
    ).distinct()


def roster_size_by_unit(roster: DataFrame) -> DataFrame:
    """Distinct people per open unit and cycle."""
    key = ["country", "company", "business_model", "structure_level", "structure_code",
           "operational_cycle"]
    return (
        roster.select(*key, "person_id").distinct()
        .groupBy(*key).agg(F.count("*").alias("people"))
    )


def roster_rollup_by_ancestor(roster: DataFrame, ancestry: DataFrame) -> DataFrame:
    """Distinct people in or below every unit that has roster members, per cycle.

    Each roster row is expanded to its own unit plus its ancestors (bounded
    by the hierarchy depth), de-duplicated per (unit, person) and counted, so
    a person counted in two units below one ancestor counts once there.
    """
    key = ["country", "company", "business_model", "operational_cycle"]
    members = roster.select(*key, "structure_level", "structure_code", "person_id").distinct()
    up = members.join(
        ancestry.select(*key, "structure_level", "structure_code", "ancestor_level", "ancestor_code"),
        key + ["structure_level", "structure_code"], "inner",
    ).select(
        *key, F.col("ancestor_level").alias("structure_level"),
        F.col("ancestor_code").alias("structure_code"), "person_id",
    )
    return (
        members.unionByName(up).distinct()
        .groupBy("country", "company", "business_model", "structure_level", "structure_code",
                 "operational_cycle")
        .agg(F.count("*").alias("people"))
    )


def roster_unit_moves(before: DataFrame, after: DataFrame) -> DataFrame:
    """People in both rosters whose sets of unit codes differ."""
    key = ["country", "company", "business_model", "person_id"]

    def units(r: DataFrame, name: str) -> DataFrame:
        return r.groupBy(*key).agg(F.sort_array(F.collect_set("structure_code")).alias(name))

    joined = units(before, "units_before").join(units(after, "units_after"), key, "inner")
    return joined.where(F.col("units_before") != F.col("units_after")).select(
        *key, "units_before", "units_after"
    )


def relations_without_person_mapping(relations: DataFrame, brm_person: DataFrame) -> DataFrame:
    """Relation ids with no person mapping, with their number of versions."""
    return (
        relations.join(brm_person.select("brm_person_uid").distinct(), "brm_person_uid", "left_anti")
        .groupBy("country", "company", "business_model", "brm_person_uid")
        .agg(F.count("*").alias("versions"))
    )
