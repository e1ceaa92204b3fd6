"""Next-cycle order propensity: how likely each roster person is to order next cycle.

The model is a logistic regression (Spark MLlib) over an activity panel with
one row per (tenant, person, cycle):

* ``orders_0``, ``orders_1``, ``orders_2``: distinct orders placed in the
  cycle and in the two before it;
* ``index_1`` .. ``index_6``: the person's performance indexes in the cycle;
* label: the person placed an order in the following cycle.

The panel is built without a person x cycle grid: each person's order counts
and indexes move to one partition, where every order count is fanned out to
the (at most four) panel cycles it informs and one aggregation assembles the
rows.  Cycles are ordered by their position in the country's calendar, so the
step from the last cycle of a year to the first of the next is one step.
Training uses only cycles whose following cycle has fully ended; scoring uses
the roster's open cycle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterline.functions.clock import ts_lit
from rosterline.functions.sizing import broadcast_if_small

TENANT = ["country", "company", "business_model"]
INDEX_CODES = (1, 2, 3, 4, 5, 6)
FEATURES = ["orders_0", "orders_1", "orders_2"] + [f"index_{c}" for c in INDEX_CODES]
PANEL_KEY = TENANT + ["person_id", "seq"]
# Panel columns that count orders, and how many cycles after those orders their row lies.
ORDER_SHIFTS = {"orders_0": 0, "orders_1": 1, "orders_2": 2, "next_orders": -1}


def cycle_sequence(structure: DataFrame, country: int) -> DataFrame:
    """Position of each of the country's cycles in calendar order, with its end.

    The distinct cycles of one country are a calendar-sized set, so the
    ordering window runs on a few dozen rows.
    """
    cycles = (
        structure.where(F.col("country") == country)
        .groupBy("operational_cycle")
        .agg(F.max("end_date").alias("cycle_end"))
    )
    w = Window.orderBy("operational_cycle")
    return cycles.withColumn("seq", F.dense_rank().over(w))


def people(relations: DataFrame, brm_person: DataFrame, country: int) -> DataFrame:
    """Person code to person id per tenant, from the country's relation versions."""
    return (
        relations.where((F.col("country") == country) & F.col("person_code").isNotNull())
        .select(*TENANT, "brm_person_uid", "person_code")
        .distinct()
        .join(brm_person.select("brm_person_uid", "person_uid").distinct(), "brm_person_uid")
        .select(*TENANT, "person_code", F.col("person_uid").alias("person_id"))
        .distinct()
    )


def activity_panel(orders: DataFrame, index: DataFrame, persons: DataFrame, cycles: DataFrame,
                   country: int, country_code: str, first_seq: int = 1) -> DataFrame:
    """One row per (tenant, person, seq) with order-lag features, indexes and next-cycle orders.

    Only rows from ``first_seq`` on are built, from the cycles that inform them.
    """
    seqs = broadcast_if_small(
        cycles.where(F.col("seq") >= first_seq - 2).select("operational_cycle", "seq"))
    per_cycle = (
        orders.where(F.col("country_code") == country_code)
        .join(seqs.withColumnRenamed("operational_cycle", "order_cycle"), "order_cycle")
        .groupBy(
            F.lit(country).alias("country"), F.col("company_id").alias("company"),
            F.col("business_model_id").alias("business_model"), "person_id", "seq",
        )
        .agg(F.countDistinct("order_uid").cast("double").alias("value"))
    )
    order_parts = per_cycle.select(
        *TENANT, "person_id", "seq", F.lit(None).cast("int").alias("index_code"), "value")
    index_parts = (
        index.where((F.col("country") == country) & F.col("index_code").isin(*INDEX_CODES))
        .join(seqs.where(F.col("seq") >= first_seq), "operational_cycle")
        .join(persons.withColumnRenamed("person_code", "consultant_code"), TENANT + ["consultant_code"])
        .select(*TENANT, "person_id", "seq", "index_code", F.col("index_value").alias("value"))
    )
    last = cycles.agg(F.max("seq")).first()[0] or 0
    # A person has one count per cycle here, and the indexes delivered.  They move once, before
    # the fan-out, and the aggregation by cycle needs no further shuffle.
    is_orders = F.col("index_code").isNull()
    shifts = F.when(is_orders, F.array(*map(F.lit, ORDER_SHIFTS.values()))).otherwise(F.array(F.lit(0)))
    parts = (
        order_parts.unionByName(index_parts)
        .repartition(*TENANT, "person_id")
        .select("*", F.explode(shifts).alias("shift"))
        .withColumn("seq", F.col("seq") + F.col("shift"))
        .where(F.col("seq").between(first_seq, last))
    )
    panel = parts.groupBy(*PANEL_KEY).agg(
        *(F.avg(F.when(is_orders & (F.col("shift") == shift), F.col("value"))).alias(name)
          for name, shift in ORDER_SHIFTS.items()),
        *(F.avg(F.when(F.col("index_code") == c, F.col("value"))).alias(f"index_{c}") for c in INDEX_CODES),
    )
    # A row exists only where the person had activity in the cycle or the two before it.
    active = F.lit(False)
    for f in FEATURES:
        active = active | F.col(f).isNotNull()
    filled = panel.where(active).fillna(0.0, subset=FEATURES + ["next_orders"])
    return filled.withColumn("label", (F.col("next_orders") > 0).cast("double")).drop("next_orders")


@dataclass(frozen=True)
class PropensityModel:
    """Fitted logistic coefficients, in the order of ``FEATURES``."""

    weights: tuple[float, ...]
    intercept: float

    def score(self) -> Column:
        """Probability of ordering next cycle as a plain column expression (runs in codegen)."""
        z = F.lit(self.intercept)
        for w, name in zip(self.weights, FEATURES):
            z = z + F.lit(w) * F.col(name)
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def fit_model(panel: DataFrame, max_seq: int, max_iter: int = 25,
              reg_param: float = 0.01) -> PropensityModel:
    """Fit the logistic model (distributed L-BFGS) on panel rows up to ``max_seq``.

    MLlib plans its input anew for the fit and for the training summary, so the
    rows are kept until it is done; otherwise each time would build the panel again.
    """
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter,
                            regParam=reg_param)
    rows = panel.where(F.col("seq") <= max_seq).select(*FEATURES, "label").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fitted = lr.fit(assembler.transform(rows))
    finally:
        rows.unpersist()
    return PropensityModel(tuple(float(w) for w in fitted.coefficients), float(fitted.intercept))


def last_closed_seq(cycles: DataFrame, as_of) -> int:
    """The position of the latest cycle that has ended before ``as_of`` (one row to the driver)."""
    row = cycles.where(F.col("cycle_end") < ts_lit(as_of)).agg(F.max("seq")).first()
    return int(row[0] or 0)


def first_open_seq(cycles: DataFrame, as_of) -> int:
    """The position of the earliest cycle that has not ended at ``as_of`` (one row to the driver)."""
    row = cycles.where(F.col("cycle_end") >= ts_lit(as_of)).agg(F.min("seq")).first()
    return int(row[0] or 1)


def next_cycle_order_propensity(roster: DataFrame, panel: DataFrame, cycles: DataFrame,
                                as_of, open_panel: DataFrame | None = None) -> DataFrame:
    """Score each roster row for ordering in the cycle after its open one.

    Training rows are those whose following cycle has ended by ``as_of``.
    ``open_panel`` may hold the panel rows of the open cycles alone, so that
    scoring does not build the whole panel again.
    """
    closed = last_closed_seq(cycles, as_of)
    model = fit_model(panel, closed - 1)
    seqs = broadcast_if_small(cycles.select("operational_cycle", "seq"))
    current = roster.join(seqs, "operational_cycle").join(
        (panel if open_panel is None else open_panel).drop("label"), PANEL_KEY, "left"
    ).fillna(0.0, subset=FEATURES)
    return current.select(
        *TENANT, "person_id", "person_code", "structure_level", "structure_code", "operational_cycle",
        *FEATURES, model.score().alias("probability"),
    )
