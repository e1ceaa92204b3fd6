"""Which web addresses to crawl: rules first, then boosted trees over lexical features.

A rule names a host and the beginning of a path, and holds for all subdomains.
Where no rule fits, gradient-boosted trees judge the address by its length, depth,
digits, entropy, parameters and the record of its domain ending.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterline.llm.storage import stored

#: Labelled addresses of each kind that the trees are fitted on.
FIT_URLS = 3_000
#: Words in a host name that mark unwanted sites, for labelling addresses.
UNWANTED = ("ads", "adult", "bet", "bets", "betting", "bonus", "casino", "cheap", "dating", "escort", "gambling", "jackpot", "loans", "lottery",
            "pills", "poker", "porn", "sex", "slots", "spam", "torrent", "track", "tracker", "viagra", "warez", "xxx")
FEATURES = ("url_length", "host_length", "labels", "hyphens", "depth", "digit_ratio", "entropy", "parameters", "ending_blocked", "ending_seen")


@dataclass(frozen=True)
class Rule:
    """allow or block a host, its subdomains, and all paths that begin with path."""

    verdict: str
    host: str
    path: str

    def fits(self) -> Column:
        host = F.col("host")
        return ((host == self.host) | host.endswith(f".{self.host}")) & F.col("path").startswith(self.path)


@dataclass(frozen=True)
class UrlModel:
    """Fitted trees, and by domain ending how many labelled addresses were seen and blocked."""

    trees: GBTClassificationModel | None
    endings: DataFrame


def with_parts(urls: DataFrame) -> DataFrame:
    """Add host (in lower case) and path to rows with a url; both are empty without ``://``."""
    upper, lower = string.ascii_uppercase, string.ascii_lowercase
    rest = F.when(F.instr("url", "://") > 0, F.substr(F.col("url"), F.instr("url", "://") + 3)).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return (urls.withColumn("host", F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), upper, lower))
            .withColumn("path", F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)))


def _ending() -> Column:
    return F.substring_index("host", ".", -2).alias("ending")


def _entropy(text: Column) -> Column:
    """Bits per character."""
    size = F.greatest(F.length(text), F.lit(1))
    part = lambda c: (F.length(text) - F.length(F.replace(text, c, F.lit("")))) / size
    return F.aggregate(F.filter(F.array_distinct(F.split(text, "")), lambda c: c != ""), F.lit(0.0), lambda sum_, c: sum_ - part(c) * F.log2(part(c)))


def _features(urls: DataFrame, endings: DataFrame) -> DataFrame:
    url = F.coalesce(F.col("url"), F.lit(""))
    count = lambda value, signs: F.regexp_count(value, F.lit(signs)).cast("double")
    # endings has at most two rows for each labelled address the trees were fitted on
    rows = urls.withColumn("ending", _ending()).join(F.broadcast(endings), "ending", "left")
    return rows.select("*", F.length(url).cast("double").alias("url_length"), F.length("host").cast("double").alias("host_length"),
                       count(F.col("host"), r"\.").alias("labels"), count(F.col("host"), "-").alias("hyphens"), count(F.col("path"), "/").alias("depth"),
                       (count(url, "[0-9]") / F.greatest(F.length(url), F.lit(1))).alias("digit_ratio"), _entropy(F.col("host")).alias("entropy"),
                       count(url, "[?&][^?&#=]+").alias("parameters"), ((F.coalesce("blocked", F.lit(0)) + 0.5) / (F.coalesce("seen", F.lit(0)) + 1)).alias("ending_blocked"),
                       F.log1p(F.coalesce("seen", F.lit(0)).cast("double")).alias("ending_seen"))


def _vector() -> VectorAssembler:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features")


def label_by_words(urls: DataFrame) -> DataFrame:
    """Addresses (url) labelled 1 where a word of the host name is UNWANTED, else 0."""
    words = F.split("host", "[^a-z0-9]+")
    return with_parts(urls.where("url is not null")).select("url", F.arrays_overlap(words, F.array(*map(F.lit, UNWANTED))).cast("int").alias("label"))


def fit_url_model(labelled: DataFrame, seed: int = 11) -> UrlModel:
    """Fit on labelled addresses (url, label 1 for block), at most FIT_URLS of each kind, chosen by a hash.

    Repeated addresses count once.  Without both kinds there are no trees, and
    addresses that no rule fits are allowed.
    """
    chosen = [labelled.where(F.col("label") == kind).distinct().orderBy(F.xxhash64("url"), "url").limit(FIT_URLS) for kind in (0, 1)]
    sample = stored(with_parts(chosen[0].unionByName(chosen[1])))
    endings = stored(sample.groupBy(_ending()).agg(F.sum("label").alias("blocked"), F.count("*").alias("seen")))
    if sample.agg(F.count_distinct("label")).first()[0] < 2:
        return UrlModel(None, endings)
    table = _vector().transform(_features(sample, endings)).select("features", F.col("label").cast("double").alias("label"))
    return UrlModel(GBTClassifier(maxIter=10, maxDepth=4, stepSize=0.3, seed=seed).fit(table.coalesce(1)), endings)


def judge_urls(urls: DataFrame, rules: list[Rule], model: UrlModel) -> DataFrame:
    """Add host, path, rule and verdict (allow or block) to rows with a url.

    The longest fitting rule decides; rule shows its host and path.  Without one,
    rule is null and the model decides.  Null addresses and those without ``://``
    have no host and are judged like any other.
    """
    columns = [c for c in urls.columns if c not in ("host", "path", "rule", "verdict")]
    parts = with_parts(urls.select(columns))
    ordered = sorted(rules, key=lambda r: len(r.host + r.path))
    pick = lambda value, rest: reduce(lambda chosen, r: F.when(r.fits(), F.lit(value(r))).otherwise(chosen), ordered, rest)
    judged = F.lit("allow")
    rows = parts.select(F.struct(*columns).alias("row"), "url", "host", "path")
    if model.trees is not None:
        rows = model.trees.transform(_vector().transform(_features(rows, model.endings)))
        judged = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return rows.select("row.*", "host", "path", pick(lambda r: r.host + r.path, F.lit(None).cast("string")).alias("rule"),
                       pick(lambda r: r.verdict, judged).alias("verdict"))
