"""Judge URLs by rules and by the reputation of their hosts.

A classifier fitted on labelled documents says which pages hold good text, and a host's share of
good pages is estimated from these outcomes.  Few pages say little, so the estimate is drawn towards that of the registered domain, the domain's towards that of its suffix,
and the suffix's towards the overall share, each by a beta prior whose weight is fitted to how much
members of a group differ.  A host is blocked only if even the upper bound of its share is low.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boutique.llm.tables import read, stored


class Rule(NamedTuple):
    """A verdict for the pages of `host` and its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)
# Suffixes of two labels under which domains are registered: general ones under a country's ending.
DOUBLE_SUFFIX = r"^(ac|co|com|edu|gov|net|org)\.[a-z]{2}$"
# The classifier of page texts is fitted on at most this many labelled documents, chosen by a hash of their ids.
FIT_DOCUMENTS = 2000
MIN_GOOD_SHARE = 0.5
# Standard deviations between a share's estimate and its upper bound.
BOUND_WIDTH = 1.645


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the path, query or fragment, A-Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to a query or fragment; empty without ``://``."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.locate("://", url)
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def longest_rule(rules: Sequence[Rule], host: Column, path: Column, value) -> Column:
    """`value(rule)` of the longest rule that fits a page, or null."""
    chosen = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda rule: len(rule.host + rule.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        chosen = F.when(fits, F.lit(value(rule))).otherwise(chosen)
    return chosen


def _prior_weight(members: DataFrame, mean: Column) -> float:
    """Weight in pages of the beta prior that draws members to their group's mean, by the method of moments."""
    n = F.col("good") + F.col("bad")
    spread = mean * (1 - mean)
    total, members_count, observed, by_chance, usual = (
        members.where(n > 0)
        .agg(F.sum(n), F.count("*"), F.sum(n * F.pow(F.col("good") / n - mean, 2)), F.sum(spread), F.sum(n * spread))
        .first()
    )
    if not total or members_count < 2 or not usual:
        return 10.0
    between = max((observed - by_chance) / total, 1e-9)
    return float(min(max(usual / total / between - 1, 1.0), 1000.0))


def host_reputation(outcomes: DataFrame, double_suffix: str = DOUBLE_SUFFIX) -> DataFrame:
    """Posterior share of good pages for every host.

    `outcomes` has a row for each page with its `host` and `good` (true, false, or null if unknown);
    `double_suffix` is a pattern of suffixes of two labels.  Returns `host`, `good_share` and `upper_share`.
    """
    labels = F.split("host", r"\.")
    two, three = F.concat_ws(".", F.slice(labels, -2, 2)), F.concat_ws(".", F.slice(labels, -3, 3))
    is_double = two.rlike(double_suffix)
    hosts = stored(
        outcomes.groupBy("host")
        .agg(F.count_if(F.col("good")).alias("good"), F.count_if(~F.col("good")).alias("bad"))
        .withColumn("domain", F.when(F.size(labels) < 2, F.col("host")).when(is_double & (F.size(labels) > 2), three).otherwise(two))
        .withColumn("suffix", F.when(is_double, two).otherwise(F.element_at(labels, -1)))
    )
    sums = [F.sum("good").alias("good"), F.sum("bad").alias("bad")]
    domains, suffixes = hosts.groupBy("domain", "suffix").agg(*sums), hosts.groupBy("suffix").agg(*sums)
    good, bad = hosts.agg(*sums).first()
    mean: Column = F.lit(((good or 0) + 1) / ((good or 0) + (bad or 0) + 2))

    def shrunk(members: DataFrame, mean: Column) -> tuple[Column, Column]:
        weight = _prior_weight(members, mean)
        n = F.col("good") + F.col("bad") + weight
        share = (F.col("good") + mean * weight) / n
        return share, F.sqrt(share * (1 - share) / (n + 1))

    suffixes = suffixes.select("suffix", shrunk(suffixes, mean)[0].alias("suffix_share"))
    domains = domains.join(suffixes, "suffix")
    domains = domains.select("domain", "suffix", shrunk(domains, F.col("suffix_share"))[0].alias("domain_share"))
    hosts = hosts.join(domains, ["domain", "suffix"])
    share, deviation = shrunk(hosts, F.col("domain_share"))
    return hosts.select("host", share.alias("good_share"), F.least(share + BOUND_WIDTH * deviation, F.lit(1.0)).alias("upper_share"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Verdict for every page's URL.

    Takes `page_id` and `url` of the pages, and `page_id` and `good` (boolean) of labelled pages; other
    columns are ignored.  Returns `page_id`, `host`, `path`, `rule` (the longest rule that fits, or
    null), `verdict` (``allow`` or ``block``: the rule's, or else by the host's reputation) and the
    host's `good_share`.  A URL that is missing or has no ``://`` has an empty host and path and is
    judged as one host.  Contradicting outcomes of a page count as bad.  A repeated page gives a row
    each time and counts each time.  Of rules of the same length, the last one given holds.
    """
    urls = pages.select(F.col("page_id").cast("long"), url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    urls = urls.withColumns({"host": F.coalesce("host", F.lit("")), "path": F.coalesce("path", F.lit(""))})
    # User names and ports don't make another site.
    urls = urls.withColumn("site", F.regexp_replace("host", "^.*@|:[0-9]*$", ""))
    labelled = outcomes.groupBy(F.col("page_id").cast("long").alias("page_id")).agg(F.min("good").alias("good"))
    reputation = host_reputation(urls.join(labelled, "page_id", "left").select(F.col("site").alias("host"), "good"))
    host, path = F.col("host"), F.col("path")
    by_rule = longest_rule(rules, host, path, lambda rule: rule.verdict)
    by_host = F.when(F.col("upper_share") < MIN_GOOD_SHARE, "block").otherwise("allow")
    return urls.join(reputation.withColumnRenamed("host", "site"), "site", "left").select(
        "page_id",
        "host",
        "path",
        longest_rule(rules, host, path, lambda rule: rule.host + rule.path).alias("rule"),
        F.coalesce(by_rule, by_host).alias("verdict"),
        "good_share",
    )


def _words(text: Column) -> Column:
    """Words and runs of other characters, in lower case."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+|[^\p{L}\s]+"), F.lit(0))


def html_text(html: Column) -> Column:
    """Text of a page without scripts, styles, comments and tags."""
    text = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")
    for reference, character in (("&lt;", "<"), ("&gt;", ">"), ("&amp;", "&")):
        text = F.replace(text, F.lit(reference), F.lit(character))
    return text


def text_outcomes(texts: DataFrame, documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """Whether each text is good, judged by logistic regression on its words.

    `texts` has `page_id` and `text`, `documents` has `doc_id` and `text`, and `labelled` has `doc_id`
    and `good`.  Returns `page_id` and `good`, which is null for texts without a word and, unless
    there are both good and bad documents to learn from, for all.
    """
    sample = labelled.dropna().select("doc_id", F.col("good").cast("double").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_DOCUMENTS)
    known = stored(documents.join(sample, "doc_id").select(_words(F.coalesce("text", F.lit(""))).alias("words"), "label"))
    words = texts.select("page_id", _words(F.coalesce("text", F.lit(""))).alias("words"))
    if known.select("label").distinct().count() < 2:
        return words.select("page_id", F.lit(None).cast("boolean").alias("good"))
    steps = [
        HashingTF(inputCol="words", outputCol="counts", numFeatures=1 << 16),
        Normalizer(inputCol="counts", outputCol="features"),
        LogisticRegression(regParam=1e-4, standardization=False, maxIter=50),
    ]
    judged = Pipeline(stages=steps).fit(known).transform(words)
    return judged.select("page_id", F.when(F.size("words") > 0, F.col("prediction") == 1).alias("good"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts for all pages.  Good text is like that of documents labelled as good and not toxic."""
    labels = read(spark, folder, "labels").select("doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))
    pages = read(spark, folder, "pages")
    texts = pages.select("page_id", html_text(F.col("html")).alias("text"))
    return judge_urls(pages, text_outcomes(texts, read(spark, folder, "documents"), labels))
