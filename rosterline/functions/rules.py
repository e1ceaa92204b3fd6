"""Segmentation rules as Spark column expressions.

Each catalog rule names its method in ``subsegmentation_function``.  A
method here is a boolean :class:`~pyspark.sql.Column` over the columns of
one bundle (the data attached to a candidate), registered under that name.
Evaluating a bundle folds the registered methods into one ``CASE`` on the
method name, so rules run inside whole-stage codegen with no Python worker.

Spark resolves every branch of a ``CASE`` even when no row takes it, so a
method is only compiled into the bundle it declares.  A rule whose method is
unknown, or that needs a target and has none, fails the run before anything
is written (:func:`check_rules`) and, should such a row still reach
evaluation, fails the task with an error naming the rule.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterline.functions.clock import utc_date

# Bundles a method can read.
INDEX = "index"          # consultant_index struct of this cycle's row for the rule's code
PROFILE = "profile"      # person, start_cycle, cycles, cycle_start, cycle_end
ORDERS = "orders"        # order features over the recent cycles
TITLES = "titles"        # open and overdue receivables
BASE = "base"            # candidate and stored state only


@dataclass(frozen=True)
class RuleMethod:
    name: str
    bundle: str
    needs_target: bool
    expression: Callable[[], Column]
    description: str = ""


def truncated(col: Column) -> Column:
    """Truncate a double toward zero (2.75 -> 2.0, -2.5 -> -2.0) without a cast overflow."""
    return col - (col % F.lit(1.0))


def _target() -> Column:
    return F.col("index_value")


def _target_or(default: float) -> Column:
    return F.coalesce(F.col("index_value"), F.lit(float(default)))


def _previous_member() -> Column:
    return F.coalesce(F.col("current.status"), F.lit(False))


def _performance_index() -> Column:
    measured = truncated(F.col("consultant_index.index_value"))
    return F.coalesce(measured == _target(), F.lit(False))


def _performance_index_exact() -> Column:
    return F.coalesce(F.col("consultant_index.index_value") == _target(), F.lit(False))


def _birthday_in_cycle() -> Column:
    # The birthday's anniversary falls inside the open cycle [cycle_start, cycle_end].
    b = F.col("person.birthday")
    start = utc_date(F.col("cycle_start"))
    end = utc_date(F.col("cycle_end"))

    def anniversary(year: Column) -> Column:
        return F.make_date(year, F.month(b), F.when((F.month(b) == 2) & (F.dayofmonth(b) == 29)
                                                    & ~(((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)),
                                                    F.lit(28)).otherwise(F.dayofmonth(b)))

    first = anniversary(F.year(start))
    second = anniversary(F.year(end))
    inside = ((first >= start) & (first <= end)) | ((second >= start) & (second <= end))
    return F.coalesce(inside, F.lit(False))


def _in_unit_cycles(cycle: Column) -> Column:
    recent = F.transform(F.col("cycles"), lambda c: c["last_cycles"])
    return F.coalesce(cycle.between(F.array_min(recent), F.array_max(recent)), F.lit(False))


def _registration() -> Column:
    # First active cycle lies within the unit's recent cycles.
    return _in_unit_cycles(F.col("start_cycle.first_cycle"))


def _first_order() -> Column:
    # The person's earliest order falls within the unit's recent cycles.
    return F.coalesce(F.col("first_order_cycle").between(F.col("window_floor"), F.col("window_ceiling")), F.lit(False))


def _order_count() -> Column:
    # Orders placed in the recent cycles reach the target (one when no target).
    return F.coalesce(F.col("orders_in_window") >= _target_or(1), F.lit(False))


def _reseller() -> Column:
    # Ordered in every one of the unit's recent cycles.
    return F.coalesce(
        (F.col("window_cycles") > 0) & (F.col("cycles_with_orders") >= F.col("window_cycles")),
        F.lit(False),
    )


def _starter_kit() -> Column:
    # Started within the recent cycles and has ordered since starting.
    started = F.col("start_cycle.first_cycle")
    return F.coalesce(
        started.between(F.col("window_floor"), F.col("window_ceiling")) & (F.col("last_order_cycle") >= started), F.lit(False)
    )


def _open_titles() -> Column:
    # Overdue unpaid receivables reach the target (one when no target).
    return F.coalesce(F.col("overdue_titles") >= _target_or(1), F.lit(False))


def _base_application() -> Column:
    # Has any performance index delivered for the open cycle.
    return F.coalesce(F.col("has_cycle_index"), F.lit(False))


def _manual_list() -> Column:
    # Membership is maintained by hand: keep the stored state.
    return _previous_member()


REGISTRY: dict[str, RuleMethod] = {
    m.name: m
    for m in (
        RuleMethod("validatePerformanceIndex", INDEX, True, _performance_index,
                   "this cycle's index, truncated toward zero, equals the target"),
        RuleMethod("validateBirthdayInCycle", PROFILE, False, _birthday_in_cycle,
                   "birthday anniversary inside the open cycle"),
        RuleMethod("validateRegistration", PROFILE, False, _registration,
                   "first active cycle within the recent unit cycles"),
        RuleMethod("validateFirstOrder", ORDERS, False, _first_order,
                   "earliest order within the recent unit cycles"),
        RuleMethod("validateOrderCount", ORDERS, False, _order_count,
                   "orders in the recent unit cycles reach the target"),
        RuleMethod("validateReseller", ORDERS, False, _reseller,
                   "ordered in every recent unit cycle"),
        RuleMethod("validateStarterKit", ORDERS, False, _starter_kit,
                   "started within the recent cycles and ordered since"),
        RuleMethod("validateOpenTitles", TITLES, False, _open_titles,
                   "overdue unpaid receivables reach the target"),
        RuleMethod("validateBaseApplication", BASE, False, _base_application,
                   "index delivered for the open cycle"),
        RuleMethod("validateManualList", BASE, False, _manual_list,
                   "stored state kept as is"),
    )
}


def registry(truncate_index: bool = True) -> dict[str, RuleMethod]:
    """The built-in methods; ``truncate_index=False`` compares the index with the target as stored."""
    if truncate_index:
        return REGISTRY
    reg = dict(REGISTRY)
    base = reg["validatePerformanceIndex"]
    reg[base.name] = RuleMethod(base.name, base.bundle, base.needs_target, _performance_index_exact,
                                "this cycle's index equals the target exactly")
    return reg


def restrict(registry: dict[str, RuleMethod], names) -> dict[str, RuleMethod]:
    """Only the methods ``names``: every other method then counts as unknown and fails the check."""
    return {n: m for n, m in registry.items() if n in set(names)}


def methods_by_bundle(methods: Iterable[str], registry: dict[str, RuleMethod] | None = None) -> dict[str, list[str]]:
    """The bundles that ``methods`` read, each with its methods."""
    reg = REGISTRY if registry is None else registry
    found: dict[str, list[str]] = {}
    for name in sorted(methods):
        found.setdefault(reg[name].bundle, []).append(name)
    return found


def _problem(reg: dict[str, RuleMethod]) -> Column:
    known = list(reg)
    need_target = [n for n, m in reg.items() if m.needs_target]
    fn = F.col("subsegmentation_function")
    return (
        F.when(fn.isNull() | ~fn.isin(*known), F.concat(F.lit("unknown rule method "), F.coalesce(fn, F.lit("null"))))
        .when(fn.isin(*need_target) & F.col("index_value").isNull(), F.lit("rule has no performance target"))
    )


def rule_problems(rules: DataFrame, registry: dict[str, RuleMethod] | None = None) -> DataFrame:
    """Rules whose method is unknown or that need a target and have none, with the reason."""
    reg = REGISTRY if registry is None else registry
    return rules.select("subsegmentation_id", "subsegmentation_function", _problem(reg).alias("problem")).where(
        F.col("problem").isNotNull()
    )


class UnusableRules(ValueError):
    """A run selects rules that it cannot evaluate; the message names them."""


@dataclass(frozen=True)
class RuleCheck:
    """What a run needs to know about its rule selection, from one aggregate."""

    rules: int
    methods: frozenset[str]


def _summary(reg: dict[str, RuleMethod]) -> list[Column]:
    problem = _problem(reg)
    offending = F.when(problem.isNotNull(), F.struct(F.col("subsegmentation_id").alias("id"), problem.alias("problem")))
    return [F.count(F.lit(1)).alias("rules"), F.collect_set("subsegmentation_function").alias("methods"),
            F.slice(F.array_sort(F.collect_list(offending)), 1, 5).alias("problems")]


def _checked(row) -> RuleCheck:
    if row.problems:
        detail = "; ".join(f"rule {p.id}: {p.problem}" for p in row.problems)
        raise UnusableRules(f"cannot evaluate rules: {detail}")
    return RuleCheck(int(row.rules), frozenset(row.methods))


def check_rules(rules: DataFrame, registry: dict[str, RuleMethod] | None = None) -> RuleCheck:
    """Raise before any work when a selected rule cannot be evaluated; else summarise the rules.

    One aggregate job returns the number of rules, their distinct method
    names and at most five offending rules; nothing else reaches the driver.
    """
    return _checked(rules.agg(*_summary(REGISTRY if registry is None else registry)).first())


def check_categories(rules: DataFrame, registry: dict[str, RuleMethod] | None = None) -> dict[str, RuleCheck | UnusableRules]:
    """The outcome of :func:`check_rules` for each ``category`` of the rules, errors returned instead of raised."""
    found: dict[str, RuleCheck | UnusableRules] = {}
    for row in rules.groupBy("category").agg(*_summary(REGISTRY if registry is None else registry)).collect():
        try:
            found[row.category] = _checked(row)
        except UnusableRules as problem:
            found[row.category] = problem
    return found


def evaluate(bundle_df: DataFrame, bundle: str, registry: dict[str, RuleMethod] | None = None) -> Column:
    """One boolean column evaluating each row's rule by its method name.

    Only methods of ``bundle`` are compiled.  A row whose rule has another or
    unknown method, or lacks a needed target, fails the task naming the rule.
    """
    reg = REGISTRY if registry is None else registry
    fn = F.col("subsegmentation_function")
    rule_id = F.col("subsegmentation_id").cast("string")
    expr = None
    for name, m in reg.items():
        if m.bundle != bundle:
            continue
        value = m.expression()
        if m.needs_target:
            value = F.when(F.col("index_value").isNull(), F.raise_error(
                F.concat(F.lit("rule "), rule_id, F.lit(f": {name} has no performance target"))
            ).cast("boolean")).otherwise(value)
        expr = F.when(fn == name, value) if expr is None else expr.when(fn == name, value)
    fail = F.raise_error(F.concat(
        F.lit("rule "), rule_id, F.lit(": unknown rule method "), F.coalesce(fn, F.lit("null"))
    )).cast("boolean")
    return fail if expr is None else expr.otherwise(fail)
