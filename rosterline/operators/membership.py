"""Segment membership: the append-only history, current state and changes.

The history holds entry (``status = true``) and exit (``false``) events per
person and rule.  The current state of a (company, country, person_id,
subsegmentation_id) key is its newest row by ``created_at``, ties broken by
the greater ``row_uid``; ``business_model`` is not part of the key.

The newest-row reduction is a ``max`` over a struct led by the ordering
fields, which Spark aggregates partially before the shuffle, so a key with
a very long history still ships one row per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterline.functions.clock import new_uuid, ts_lit, utc_date

STATE_KEY = ("company", "country", "person_id", "subsegmentation_id")
HISTORY_COLUMNS = ("country", "company", "business_model", "person_id", "subsegmentation_id",
                   "status", "row_uid", "created_at", "created_by")


def newest_per_key(history: DataFrame, key=STATE_KEY) -> DataFrame:
    """Newest history row per key (created_at, then row_uid), all nine columns."""
    others = [c for c in HISTORY_COLUMNS if c not in ("created_at", "row_uid")]
    best = F.max(F.struct("created_at", "row_uid", *others)).alias("_best")
    return history.groupBy(*key).agg(best).select(
        *[F.col(f"_best.{c}").alias(c) for c in HISTORY_COLUMNS]
    )


def current_membership(history: DataFrame) -> DataFrame:
    """The newest stored state of every person and rule."""
    return newest_per_key(history)


def merge_state(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of history rows into a current-state table.

    A batch row replaces the stored row of its key when it is newer
    (``created_at``, then ``row_uid``).  The merge is idempotent and
    order-independent: it is the same reduction as :func:`current_membership`.
    """
    return newest_per_key(state.select(*HISTORY_COLUMNS).unionByName(batch.select(*HISTORY_COLUMNS)))


def state_struct(prefix: str = "") -> Column:
    return F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in HISTORY_COLUMNS])


def base_with_state(candidates: DataFrame, current: DataFrame) -> DataFrame:
    """Distinct candidates with their stored state attached as ``current`` (null if none)."""
    cur = current.select(
        *[F.col(k).alias(f"_k_{k}") for k in STATE_KEY],
        state_struct().alias("current"),
    )
    cand = candidates.distinct()
    cond = [cand[k] == cur[f"_k_{k}"] for k in STATE_KEY]
    joined = cand.join(cur, cond, "left")
    return joined.select(*cand.columns, "current")


def changes(results: DataFrame, run_ts, engine: str | None, collapse: bool = True) -> DataFrame:
    """Membership events where a rule's result differs from the stored state.

    ``results`` has the tenant, ``person_id``, ``subsegmentation_uid``,
    ``subsegmentation_id``, ``previous_status`` and ``result``.  A missing
    previous state counts as not a member.  With ``collapse`` the rows of one
    person and rule are first reduced to one (true if any row is true), so a
    run emits at most one event per person and rule; without it every
    evaluated row can emit its own event.  Rule ids of 0 or below never emit.
    Without an ``engine`` the results name it in a column of that name.
    """
    rows = results if engine is None else results.withColumn("engine", F.lit(engine))
    if collapse:
        rows = rows.groupBy(
            "country", "company", "business_model", "person_id", "subsegmentation_uid",
            "subsegmentation_id", "previous_status", "engine",
        ).agg(F.bool_or("result").alias("result"))
    emitted = rows.where(
        (F.col("subsegmentation_id") > 0)
        & (F.col("result") != F.coalesce(F.col("previous_status"), F.lit(False)))
    )
    return emitted.select(
        "country", "company", "business_model", "person_id", "subsegmentation_id",
        F.col("result").alias("status"),
        new_uuid().alias("row_uid"),
        ts_lit(run_ts).alias("created_at"),
        F.upper("engine").alias("created_by"),
    )


def history_of_results(results: DataFrame, engine: str) -> DataFrame:
    """The events of successive runs over rule results that are known for every run.

    ``results`` has the tenant, ``person_id``, ``subsegmentation_id``, ``result`` and
    ``run_at``, with a row only where a rule was evaluated.  After a run a
    person's state is the run's result, so a run has an event where its
    result differs from that of the last run that evaluated the rule for the
    person.  At first nobody is a member.
    """
    rule = ["country", "company", "business_model", "person_id", "subsegmentation_id"]
    by_run = results.where("subsegmentation_id > 0").groupBy(*rule, "run_at").agg(F.bool_or("result").alias("status"))
    before = F.lag("status", 1, False).over(Window.partitionBy(*rule).orderBy("run_at"))
    return by_run.withColumn("before", before).where("status <> before").select(
        *rule, "status", new_uuid().alias("row_uid"), F.col("run_at").alias("created_at"), F.upper(F.lit(engine)).alias("created_by"))


def unevaluated_members(base: DataFrame, index: DataFrame, cycles: DataFrame) -> DataFrame:
    """Current members a performance-index run cannot evaluate, and so never exits.

    A candidate stored as a member whose rule has no index code, or who has
    no index row of that code for the open cycle, drops out of the index
    bundle: no result, so no exit event.  ``cycles`` (tenant, cycle) narrows
    the index table to the open cycles before the anti join.
    """
    tenant = ["country", "company", "business_model"]
    members = base.where(F.col("current.status"))
    delivered = index.join(cycles.select(*tenant, "operational_cycle").distinct(),
                           tenant + ["operational_cycle"], "left_semi").select(
        *tenant, F.col("consultant_code").alias("person_code"), "operational_cycle", "index_code",
    )
    missing = members.join(delivered, tenant + ["person_code", "operational_cycle", "index_code"],
                           "left_anti")
    return missing.select(
        "country", "company", "business_model", "person_id", "subsegmentation_uid",
        "subsegmentation_id", "operational_cycle", "structure_code", "index_code",
        F.col("current.created_at").alias("member_since"),
        F.when(F.col("index_code").isNull(), F.lit("rule has no index code"))
        .when(F.col("person_code").isNull(), F.lit("person has no person code"))
        .otherwise(F.lit("no index row for the open cycle")).alias("reason"),
    )


def rule_evaluation_coverage(base: DataFrame, index: DataFrame, cycles: DataFrame) -> DataFrame:
    """Per rule: candidates, how many a performance-index run can evaluate, and current members.

    A candidate is evaluable when the rule has an index code and the person
    has an index row of that code for the open cycle.  The index table is
    narrowed to the open (tenant, cycle) pairs and reduced to distinct keys
    before the join, and the counts are partial aggregates.
    """
    tenant = ["country", "company", "business_model"]
    key = tenant + ["person_code", "operational_cycle", "index_code"]
    delivered = index.join(cycles.select(*tenant, "operational_cycle").distinct(),
                           tenant + ["operational_cycle"], "left_semi").select(
        *tenant, F.col("consultant_code").alias("person_code"), "operational_cycle", "index_code",
    ).distinct().withColumn("_delivered", F.lit(True))
    flagged = base.join(delivered, key, "left")
    return flagged.groupBy(*tenant, "subsegmentation_uid", "subsegmentation_id").agg(
        F.count(F.lit(1)).alias("candidates"),
        F.count(F.when(F.col("_delivered"), 1)).alias("evaluable"),
        F.count(F.when(F.col("current.status"), 1)).alias("current_members"),
        F.count(F.when(F.col("current.status") & F.col("_delivered").isNull(), 1)).alias("members_not_evaluable"),
    )


def segment_members_current(current: DataFrame) -> DataFrame:
    """Keys whose newest state is membership, with the time they entered."""
    return current.where(F.col("status")).select(
        "country", "company", "business_model", "person_id", "subsegmentation_id",
        F.col("created_at").alias("member_since"),
    )


def segment_size_by_rule(members: DataFrame) -> DataFrame:
    """Current members per rule, country and company."""
    return members.groupBy("country", "company", "subsegmentation_id").agg(
        F.countDistinct("person_id").alias("members")
    )


def membership_flow_by_day(history: DataFrame) -> DataFrame:
    """Entries and exits recorded per rule and UTC day; exact repeats count once."""
    return (
        history.distinct()
        .groupBy("country", "company", "subsegmentation_id", utc_date(F.col("created_at")).alias("day"))
        .agg(
            F.count(F.when(F.col("status"), 1)).alias("entries"),
            F.count(F.when(~F.col("status"), 1)).alias("exits"),
        )
    )


def with_previous(rows: DataFrame, values: list[str], key=STATE_KEY) -> DataFrame:
    """Add ``prev_<v>`` for each of ``values``: the value on the key's previous row.

    Rows are ordered by (created_at, row_uid) within a key.  To keep a key
    with a very long history from landing in one task, the ordering window
    runs per (key, UTC day); the first row of a day takes the previous day's
    last row, found with a partial ``max`` per (key, day) and a window over
    one row per day.
    """
    day = "_day"
    r = rows.withColumn(day, utc_date(F.col("created_at")))
    w = Window.partitionBy(*key, day).orderBy("created_at", "row_uid")
    in_day = r.select(
        "*", F.row_number().over(w).alias("_pos"),
        *[F.lag(v).over(w).alias(f"_lag_{v}") for v in values],
    )
    tails = r.groupBy(*key, day).agg(
        F.max(F.struct("created_at", "row_uid", *[v for v in values if v not in ("created_at", "row_uid")]))
        .alias("_tail")
    )
    prev_tail = tails.select(
        *[F.col(k).alias(f"_t_{k}") for k in key], F.col(day).alias("_t_day"),
        F.lag("_tail").over(Window.partitionBy(*key).orderBy(day)).alias("_prev_tail"),
    )
    cond = [in_day[k].eqNullSafe(prev_tail[f"_t_{k}"]) for k in key] + [in_day[day] == prev_tail["_t_day"]]
    joined = in_day.join(prev_tail, cond, "left")
    return joined.select(
        *rows.columns,
        *[F.when(F.col("_pos") == 1, F.col(f"_prev_tail.{v}")).otherwise(F.col(f"_lag_{v}")).alias(f"prev_{v}")
          for v in values],
    )


def membership_spells(history: DataFrame) -> DataFrame:
    """Entry-to-exit spells per person and rule.

    The state after an event is the event's status (an entry while a member
    or an exit while not a member changes nothing), so a spell opens at a
    true event whose predecessor is false or absent and closes at the next
    false event.  Openings and closings alternate, so a closing's spell
    opened at the transition just before it, and a key whose last transition
    is an opening has one spell still open.
    """
    rows = history.select(*HISTORY_COLUMNS).distinct()
    marked = with_previous(rows, ["status"]).where(
        (F.col("status") & F.coalesce(~F.col("prev_status"), F.lit(True)))
        | ((~F.col("status")) & F.coalesce(F.col("prev_status"), F.lit(False)))
    ).select(*STATE_KEY, "created_at", "row_uid", "status")
    paired = with_previous(marked, ["created_at"])
    closed = paired.where(~F.col("status")).select(
        "country", "company", "person_id", "subsegmentation_id",
        F.col("prev_created_at").alias("entered_at"), F.col("created_at").alias("exited_at"),
    )
    last = marked.groupBy(*STATE_KEY).agg(F.max(F.struct("created_at", "row_uid", "status")).alias("_last"))
    still_open = last.where(F.col("_last.status")).select(
        "country", "company", "person_id", "subsegmentation_id",
        F.col("_last.created_at").alias("entered_at"), F.lit(None).cast("timestamp").alias("exited_at"),
    )
    return closed.unionByName(still_open)


def redundant_history_events(history: DataFrame) -> DataFrame:
    """Events that change nothing: a repeated status, or an exit as a key's first event."""
    rows = history.select(*HISTORY_COLUMNS).distinct()
    with_prev = with_previous(rows, ["status", "row_uid"])
    redundant = F.when(
        F.col("prev_row_uid").isNull(), ~F.col("status")
    ).otherwise(F.col("status") == F.col("prev_status"))
    return with_prev.where(redundant).select(
        *HISTORY_COLUMNS, F.col("prev_row_uid").alias("previous_row_uid")
    )


def segment_transitions(history: DataFrame, segments: DataFrame) -> DataFrame:
    """People who stay in, enter, leave or move between segments on each day a run wrote events.

    ``segments`` lists the (country, company, subsegmentation_id) that count.
    Moves are found on one row per person, rule and day.  Those who stay are
    never listed person by person: their number follows from the running sum
    of entries and exits of the rule.
    """
    rule, scope = ["country", "company", "subsegmentation_id"], ["country", "company"]
    newest = F.max(F.struct("created_at", "row_uid", "status"))
    daily = history.join(segments, rule, "left_semi").groupBy(
        *rule, "person_id", utc_date(F.col("created_at")).alias("run_date")
    ).agg(newest["status"].alias("status"))
    before = F.lag("status").over(Window.partitionBy(*rule, "person_id").orderBy("run_date"))
    moved = daily.withColumn("was", F.coalesce(before, F.lit(False))).where(
        (F.col("status") != F.col("was")) & F.col("person_id").isNotNull())

    at = [*scope, "person_id", "run_date"]
    left = moved.where("was").select(*at, F.col("subsegmentation_id").alias("from_rule"))
    entered = moved.where("status").select(*at, F.col("subsegmentation_id").alias("to_rule"))
    moves = left.join(entered, at, "full").groupBy("run_date", *scope, "from_rule", "to_rule").agg(
        F.count("*").alias("people"))

    # One row per day of the history.
    runs = daily.select("run_date").distinct().select(
        "run_date", F.row_number().over(Window.orderBy("run_date")).alias("run"),
        F.count("*").over(Window.partitionBy()).cast("int").alias("runs"))
    by_run = Window.partitionBy(*rule).orderBy("run")
    members = moved.groupBy(*rule, "run_date").agg(
        F.count_if("status").alias("entries"), F.count_if("was").alias("exits")
    ).join(runs, "run_date").select(
        *rule, "entries", F.col("run").alias("since"), F.sum(F.col("entries") - F.col("exits")).over(by_run).alias("members"),
        F.coalesce(F.lead("run").over(by_run) - 1, F.col("runs")).alias("until"))
    stayed = members.select("*", F.explode(F.sequence("since", "until")).alias("run")).select(
        *rule, "run", (F.col("members") - F.when(F.col("run") == F.col("since"), F.col("entries")).otherwise(0)).alias("people")
    ).where("people > 0").join(runs, "run").select(
        "run_date", *scope, F.col("subsegmentation_id").alias("from_rule"), F.col("subsegmentation_id").alias("to_rule"), "people")
    return stayed.unionByName(moves)


def segment_reach_approx(history: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct people who ever entered each rule's segment (HyperLogLog++)."""
    return (
        history.where(F.col("status"))
        .groupBy("country", "company", "subsegmentation_id")
        .agg(F.approx_count_distinct("person_id", rsd).cast("double").alias("approx_people"))
    )
