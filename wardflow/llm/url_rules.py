"""Allow or block web addresses by written rules and by rules mined from labels.

Spark's FP-growth finds token combinations of labelled addresses that go with a
verdict.  Those that are frequent and reliable enough become rules, listed in
an inverted index under their rarest token.  Built-in functions and MLlib only.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.llm.storage import saved

# A combination must occur with its verdict in so many labelled addresses, however
# many there are, and the verdict must hold for this share of those with the combination.
MIN_ADDRESSES = 20
MIN_CONFIDENCE = 0.75
DEFAULT_VERDICT = "allow"

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_VERDICT_MARK = "verdict="


class UrlRule(NamedTuple):
    """``pattern`` is a host, a slash and the start of a path; the host covers its subdomains."""

    verdict: str
    pattern: str


def url_host(url: Column | str) -> Column:
    """From behind the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 1)
    return F.translate(host, _CAPITALS, _CAPITALS.lower())


def url_path(url: Column | str) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 2)


def written_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> tuple[Column, Column]:
    """Pattern and verdict of the longest written rule that fits, null if none does."""
    pattern, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.pattern)):
        name, _, start = rule.pattern.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")
        pattern = F.when(fits, F.lit(rule.pattern)).otherwise(pattern)
        verdict = F.when(fits, F.lit(rule.verdict)).otherwise(verdict)
    return pattern, verdict


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct host labels (``h:``) and path parts without digits (``p:``)."""
    labels = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("h:"), x))
    parts = F.transform(F.filter(F.split(F.lower(path), r"[/._-]+"), lambda x: ~x.rlike(r"\d")),
                        lambda x: F.concat(F.lit("p:"), x))
    return F.array_sort(F.array_distinct(F.filter(F.concat(labels, parts), lambda x: F.length(x) > 2)))


def mine_rules(labelled: DataFrame, min_addresses: int = MIN_ADDRESSES,
               min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Rules ``antecedent``, ``verdict``, ``confidence`` and the ``posting`` token they are listed under.

    ``labelled`` has ``tokens`` and ``verdict`` (``allow`` or ``block``).
    """
    spark = labelled.sparkSession
    baskets = saved(labelled.where("verdict is not null and size(tokens) > 0").select(
        F.array_append("tokens", F.concat(F.lit(_VERDICT_MARK), "verdict")).alias("items")), "baskets")
    total = baskets.count()
    if total < min_addresses:
        return spark.createDataFrame([], "antecedent array<string>, verdict string, confidence double, posting string")
    # The share is rounded up to a count again; half an address less keeps that exact.
    support = (min_addresses - 0.5) / total
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(baskets)
    rules = (model.associationRules.withColumn("_to", F.col("consequent")[0])
             .where(F.col("_to").startswith(_VERDICT_MARK))
             .select("antecedent", F.substring("_to", len(_VERDICT_MARK) + 1, 100).alias("verdict"), "confidence"))
    counts = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")
    rarest = (rules.select("antecedent", F.explode("antecedent").alias("token")).join(counts, "token")
              .groupBy("antecedent").agg(F.min_by("token", F.struct("freq", "token")).alias("posting")))
    return saved(rules.join(rarest, "antecedent"), "url-rules")


def match_rules(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """The verdict of the most reliable rule whose tokens all occur in ``tokens``; sets without one drop out."""
    hits = (token_sets.select("tokens", F.explode("tokens").alias("posting")).join(rules, "posting")
            .where(F.size(F.array_except("antecedent", "tokens")) == 0))
    order = F.struct("confidence", F.size("antecedent"), F.concat_ws(" ", F.array_sort("antecedent")), "verdict")
    return hits.groupBy("tokens").agg(F.max_by("verdict", order).alias("mined"))


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], labelled: DataFrame, id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """Judge every address: the longest written rule decides, else the best mined one, else ``allow``.

    ``labelled`` has ``url`` and ``verdict``.  Returns ``<id_col>``, ``host``,
    ``path``, ``rule`` (the written rule's pattern or null) and ``verdict``.  A
    null address, or one without ``://``, has an empty host and path.
    """
    mined = mine_rules(labelled.select(url_tokens(url_host("url"), url_path("url")).alias("tokens"), "verdict"))
    parts = pages.select(id_col, url_host(url_col).alias("host"), url_path(url_col).alias("path"))
    pattern, verdict = written_rule(F.col("host"), F.col("path"), rules)
    judged = parts.select(id_col, "host", "path", pattern.alias("rule"), verdict.alias("_verdict"),
                          url_tokens(F.col("host"), F.col("path")).alias("tokens"))
    # Many addresses share their tokens, so each distinct set is matched once.
    matched = match_rules(judged.where("rule is null").select("tokens").distinct(), mined)
    return judged.join(matched, "tokens", "left").select(
        id_col, "host", "path", "rule", F.coalesce("_verdict", "mined", F.lit(DEFAULT_VERDICT)).alias("verdict"))
