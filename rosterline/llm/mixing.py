"""Mixing sources to target weights.

Tokens are summed by source, language and topic.  Iterative proportional
fitting scales these cells until the totals of every source, language and topic
match their targets, and documents are then sampled with the probability that
gives each cell its fitted share.  The fit is one factor for each category, so
every category has its own, however many there are.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterline.functions.sizing import broadcast_if_small
from rosterline.llm.storage import stored

#: Cells up to this number are fitted in memory, more of them as tables by the same steps.
LOCAL_CELLS = 100_000
MISSING = "(none)"
MAX_SWEEPS = 1000
#: Fitting ends when a sweep brings the totals closer to their targets by less than this.
CLOSE_ENOUGH = 1e-9
CLOSE_ENOUGH_IN_TABLES = 1e-5


def text_topic(text: Column) -> Column:
    """A coarse topic by the make-up of a text: figures, markup, list, note, article or treatise."""
    length = F.greatest(F.length(text), F.lit(1))
    share = lambda pattern: F.regexp_count(text, F.lit(pattern)) / length
    return (F.when(text.isNull() | (F.length(text) == 0), "none")
            .when(share(r"[#*$%&|<>{}=]+") > 0.02, "markup")
            .when(share(r"[0-9]+") > 0.02, "figures")
            .when(share(r"\n") > 0.02, "list")
            .when(length < 1_000, "note").when(length < 10_000, "article").otherwise("treatise"))


def tempered(shares: Mapping[str, float], power: float) -> dict[str, float]:
    """Targets between the given shares (power 1) and equal ones (power 0)."""
    raised = {k: v**power for k, v in shares.items() if v > 0}
    return {k: v / sum(raised.values()) for k, v in raised.items()}


def rake(tokens: np.ndarray, codes: list[np.ndarray], targets: list[np.ndarray]) -> list[np.ndarray]:
    """One factor per category, so that scaled cells sum to 1 and their totals match the targets.

    tokens has a value for each cell, codes the number of its category in every dimension.
    Targets of categories without tokens are spread over the others of their dimension.
    """
    shares, axes = tokens / tokens.sum(), range(len(codes))
    totals = lambda axis, values: np.bincount(codes[axis], values, minlength=len(targets[axis]))
    wanted = [np.where(totals(a, shares) > 0, t, 0.0) for a, t in enumerate(targets)]
    wanted = [t / t.sum() if t.sum() > 0 else totals(a, shares) for a, t in enumerate(wanted)]
    factors, last = [np.ones(len(t)) for t in targets], np.inf
    for _ in range(MAX_SWEEPS):
        off = 0.0
        for axis in axes:
            others = reduce(np.multiply, [factors[a][codes[a]] for a in axes if a != axis], shares)
            now = totals(axis, others)
            off += np.abs(now * factors[axis] - wanted[axis]).sum()
            factors[axis] = np.divide(wanted[axis], now, out=np.zeros_like(now), where=now > 0)
        if abs(last - off) < CLOSE_ENOUGH:
            break
        last = off
    return factors


def sampling_scale(budget: float, split: Callable[[float], tuple[float, float]]) -> float:
    """Scale of the cells' rates at which a sample holds budget tokens.

    A cell never gives more than it has; what it lacks is made up by the others.
    split takes a scale and returns the tokens of the cells that it exhausts, and the
    sum of tokens times rate of the others.
    """
    scale = 0.0
    while True:
        full, left = split(scale)
        larger = (budget - full) / left if left > 0 else scale
        if larger <= scale * (1 + 1e-12):
            return scale
        scale = larger


def _fit_in_memory(cells: pd.DataFrame, targets: Mapping[str, Mapping[str, float] | float], keep: float) -> tuple[dict[str, pd.DataFrame], float]:
    tokens = cells["tokens"].to_numpy(float)
    codes, names, wanted = [], [], []
    for k, target in targets.items():
        code, found = pd.factorize(cells[k])
        shares = dict(zip(found, np.bincount(code, tokens) / tokens.sum(), strict=True))
        own = target if isinstance(target, Mapping) else tempered(shares, target)
        codes.append(code)
        names.append(found)
        wanted.append(np.array([own.get(v, 0.0) for v in found]))
    factors = rake(tokens, codes, wanted)
    rate = reduce(np.multiply, [f[c] for f, c in zip(factors, codes, strict=True)])

    def split(scale: float) -> tuple[float, float]:
        full = rate * scale >= 1
        return tokens[full].sum(), (tokens * rate)[~full].sum()

    tables = {k: pd.DataFrame({k: n, "factor": f}) for k, n, f in zip(targets, names, factors, strict=True)}
    return tables, sampling_scale(keep * tokens.sum(), split)


def _fit_in_tables(cells: DataFrame, targets: Mapping[str, Mapping[str, float] | float], keep: float) -> tuple[dict[str, DataFrame], float]:
    """The steps of rake() with a table of factors for each dimension; the driver sees sums only."""
    total = float(cells.agg(F.sum("tokens")).first()[0])
    factors = {}
    for k, target in targets.items():
        shares = cells.groupBy(k).agg((F.sum("tokens") / total).alias("share"))
        if isinstance(target, Mapping):
            given = cells.sparkSession.createDataFrame([(c, float(v)) for c, v in target.items()], f"`{k}` string, wanted double")
            shares = shares.join(given, k, "left").fillna(0.0, "wanted")
        else:
            shares = shares.withColumn("wanted", F.pow("share", F.lit(target)))
        shares = stored(shares)
        whole = shares.agg(F.sum("wanted")).first()[0]
        factors[k] = shares.select(k, (F.col("wanted") / whole if whole > 0 else F.col("share")).alias("wanted"), F.lit(1.0).alias("factor"))

    def rated(dimensions: list[str]) -> DataFrame:
        rows = cells.withColumn("rate", F.lit(1.0))
        for k in dimensions:
            rows = rows.join(factors[k].select(k, "factor"), k).withColumn("rate", F.col("rate") * F.col("factor")).drop("factor")
        return rows

    last = np.inf
    for _ in range(MAX_SWEEPS):
        off = 0.0
        for k in targets:
            now = rated([d for d in targets if d != k]).groupBy(k).agg((F.sum(F.col("tokens") * F.col("rate")) / total).alias("now"))
            factors[k] = stored(factors[k].join(now, k).select(
                k, "wanted", F.when(F.col("now") > 0, F.col("wanted") / F.col("now")).otherwise(0.0).alias("factor"),
                F.abs(F.col("now") * F.col("factor") - F.col("wanted")).alias("off")))
            off += factors[k].agg(F.sum("off")).first()[0]
        if abs(last - off) < CLOSE_ENOUGH_IN_TABLES:
            break
        last = off
    rates = stored(rated(list(targets)).select("tokens", "rate"))

    def split(scale: float) -> tuple[float, float]:
        full = F.col("rate") * scale >= 1
        sums = rates.agg(F.sum(F.when(full, F.col("tokens"))), F.sum(F.when(~full, F.col("tokens") * F.col("rate")))).first()
        return float(sums[0] or 0), float(sums[1] or 0)

    return factors, sampling_scale(keep * total, split)


def mix_to_targets(docs: DataFrame, dimensions: Mapping[str, Column], targets: Mapping[str, Mapping[str, float] | float],
                   keep: float = 0.5, seed: int = 0) -> DataFrame:
    """Choose documents so that their tokens match target shares in every dimension at once.

    docs needs doc_id and text.  dimensions names the categories, targets gives for
    each dimension either shares by category or a power for tempered().  Categories
    missing in given shares are not sampled.  Nulls share the category (none).  keep is
    the share of all tokens (words) to sample.  Returns every row of docs with one
    added column, mix, a struct of the categories, n_tokens, probability and
    chosen.  The choice depends on doc_id and seed alone, so repeated rows are chosen
    together.  Documents without words count as one token.  An empty table gives an
    empty result.
    """
    n_tokens = F.greatest(F.regexp_count(F.coalesce(F.col("text"), F.lit("")), F.lit(r"\S+")), F.lit(1)).cast("long")
    docs, spark = docs.drop("mix"), docs.sparkSession
    labels = [F.coalesce(c.cast("string"), F.lit(MISSING)).alias(k) for k, c in dimensions.items()]
    targets = {k: targets[k] for k in dimensions}
    cells = docs.groupBy(*labels).agg(F.sum(n_tokens).alias("tokens"))
    found = cells.limit(LOCAL_CELLS + 1).toPandas()
    if found.empty:
        factors, scale = {k: spark.createDataFrame([], f"`{k}` string, factor double") for k in dimensions}, 0.0
    elif len(found) <= LOCAL_CELLS:
        fitted, scale = _fit_in_memory(found, targets, keep)
        factors = {k: spark.createDataFrame(list(t.itertuples(index=False, name=None)), f"`{k}` string, factor double") for k, t in fitted.items()}
    else:
        factors, scale = _fit_in_tables(stored(cells), targets, keep)
    uniform = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) / float(1 << 53)
    rows = docs.select(F.struct("*").alias("row"), F.struct(*labels).alias("mix"), n_tokens.alias("n_tokens"), uniform.alias("uniform"),
                       F.lit(scale).alias("probability"))
    for k, table in factors.items():
        table = broadcast_if_small(table.select(F.col(k).alias("category"), "factor"))
        rows = (rows.join(table, F.col(f"mix.{k}") == F.col("category"), "left")
                .withColumn("probability", F.col("probability") * F.col("factor")).drop("category", "factor"))
    probability = F.least("probability", F.lit(1.0))
    return rows.select("row.*", F.struct(
        "mix.*", "n_tokens", probability.alias("probability"), (F.col("uniform") < probability).alias("chosen")).alias("mix"))
