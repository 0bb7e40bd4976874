"""Judge URLs by rules, and by character language models where no rule fits.

Two smoothed variable-order Markov models are counted from the URLs that the
rules allow and block.  A URL without a rule is judged by the mean log ratio of
its characters' probabilities under the two models, against a threshold
calibrated on the URLs with a rule.

Everything is counted from one table: how often each string of ``ORDER``
characters occurs in allowed, blocked and all URLs.  Shorter contexts are sums
over it, and since it holds the strings of URLs without a rule as well, every
character that will be judged has its probabilities in the model.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.common import unused, written
from starforge.session import shuffle_partitions

# Characters per string: the judged one and its context.
ORDER = 4
# Weight of the shorter context's estimate, in occurrences.
SMOOTHING = 4.0
# The model is broadcast up to this many rows of about 50 bytes.
BROADCAST_ROWS = 1 << 19


@dataclass(frozen=True)
class Rule:
    """A verdict for a host and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    verdict: str


RULES = (
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for NULL or no ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, parts, 1), string.ascii_uppercase,
                       string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, parts, 2), F.lit(""))


def _first_rule(rules: tuple[Rule, ...], host: Column, path: Column, value) -> Column:
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):  # the longest is tested first
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.lit(value(rule))).otherwise(found)
    return found


def _strings(url: Column) -> Column:
    """For each character of a URL, it and the ``ORDER - 1`` characters before it."""
    plain = F.translate(url, string.ascii_uppercase + "123456789",
                        string.ascii_lowercase + "000000000")
    letters = F.filter(F.split(F.concat(F.lit(" " * (ORDER - 1)), plain), ""), lambda c: c != "")
    return F.transform(F.sequence(F.lit(1), F.size(letters) - (ORDER - 1)),
                       lambda i: F.array_join(F.slice(letters, i, ORDER), ""))


def log_ratios(counts: DataFrame) -> DataFrame:
    """``gram`` and ``ratio``: log P(last character | rest) if allowed, less that if blocked.

    ``counts`` has gram (``ORDER`` characters), allowed and blocked.  Each
    order's estimate is its counts plus ``SMOOTHING`` occurrences spread as the
    next shorter context has it; below all of them every character is alike.
    """
    kinds = ("allowed", "blocked")
    shorter = None
    for order in range(1, ORDER + 1):
        level = (counts.groupBy(F.expr(f"right(gram, {order})").alias("gram"))
                 .agg(*[F.sum(k).alias(k) for k in kinds]))
        context = Window.partitionBy(F.expr(f"left(gram, {order - 1})"))
        level = level.select("gram", *kinds, *[F.sum(k).over(context).alias(f"{k}_context")
                                               for k in kinds],
                             F.count(F.lit(1)).over(context).alias("choices"))
        if shorter is None:
            level = level.select("*", *[(1 / F.col("choices")).alias(f"{k}_before")
                                        for k in kinds])
        else:
            level = level.join(shorter, F.expr(f"right(gram, {order - 1})") == F.col("suffix"))
        chance = [(F.col(k) + SMOOTHING * F.col(f"{k}_before"))
                  / (F.col(f"{k}_context") + SMOOTHING) for k in kinds]
        level = level.select("gram", *[c.alias(k) for c, k in zip(chance, kinds)])
        shorter = level.select(F.col("gram").alias("suffix"),
                               *[F.col(k).alias(f"{k}_before") for k in kinds])
    return level.select("gram", (F.log("allowed") - F.log("blocked")).alias("ratio"))


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, url: str = "url") -> DataFrame:
    """Return ``pages`` with host, path, rule and verdict (``allow`` or ``block``).

    ``rule`` is the longest fitting rule as text, or NULL where the models
    decide.  Columns of ``pages`` that have one of the four names are replaced.

    A NULL or empty URL has nothing to judge and is allowed.  If no URL has a
    rule, or all rules that fit agree, there is no contrast to learn and URLs
    without a rule are allowed.  Repeated URLs are judged once and agree.
    """
    pages = pages.drop(*(c for c in pages.columns
                         if c.lower() in ("host", "path", "rule", "verdict")))
    host, path = host_and_path(F.col(url))
    ruled = (pages.withColumn("host", host).withColumn("path", path)
             .withColumn("rule", _first_rule(rules, F.col("host"), F.col("path"),
                                             lambda r: r.host + r.path)))
    decided = _first_rule(rules, F.col("host"), F.col("path"), lambda r: r.verdict)
    urls = written(
        ruled.where(F.length(url) > 0).select(F.col(url).alias("url"), decided.alias("decided"))
        .distinct(), "url-texts")
    # URLs are few bytes but much work, so they are dealt by number and not by size.
    dealt = urls.repartition(shuffle_partitions(pages.sparkSession), "url")
    strings = dealt.select("url", "decided", F.explode(_strings(F.col("url"))).alias("gram"))
    counts = written(
        strings.groupBy("gram")
        .agg(F.count_if(F.col("decided") == "allow").alias("allowed"),
             F.count_if(F.col("decided") == "block").alias("blocked")), "url-counts")
    model = written(log_ratios(counts), "url-model")
    if model.count() <= BROADCAST_ROWS:
        model = F.broadcast(model)
    scores = written(strings.join(model, "gram").groupBy("url", "decided")
                     .agg(F.avg("ratio").alias("score")), "url-scores")

    # The threshold lies equally many standard deviations from both kinds.
    sides = {r["decided"]: r for r in scores.where("decided is not null").groupBy("decided")
             .agg(F.avg("score").alias("mean"), F.stddev_pop("score").alias("spread")).collect()}
    threshold = float("-inf")
    if len(sides) == 2:
        good, bad = sides["allow"], sides["block"]
        spread = good["spread"] + bad["spread"]
        lean = bad["spread"] / spread if spread else 0.5
        threshold = bad["mean"] + lean * (good["mean"] - bad["mean"])
    judged = scores.where("decided is null").select(
        F.col("url").alias(text := unused(ruled, "judged_url")[0]),
        F.when(F.col("score") >= threshold, "allow").otherwise("block").alias("verdict"))
    return (ruled.join(judged, F.col(url) == F.col(text), "left")
            .withColumn("verdict", F.coalesce(decided, F.col("verdict"), F.lit("allow")))
            .select(*pages.columns, "host", "path", "rule", "verdict"))
