"""URL filtering by rules and by the reputation of hosts.

Labelled pages give each host a share of bad outcomes. Few labels say little,
so the share is shrunk: a host towards its registered domain, the domain
towards its suffix, and the suffix towards all pages. How strongly follows
from how much siblings differ in the data (a beta-binomial model fitted by
moments). A host is blocked only if the lower bound of its posterior bad share
is above a limit. Everything is DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.tables import checkpointed, read_table

# (verdict, host, path): fits the host, its subdomains and paths that start so.
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
# Second labels under which names are registered in country domains, as in co.uk.
SECOND_LEVEL = ("ac", "co", "com", "edu", "gov", "net", "org")
BLOCK_ABOVE = 0.5
BOUND_DEVIATIONS = 1.645


def url_parts(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path of a URL; both empty for null or text without `://`."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, pattern, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules=URL_RULES) -> tuple[Column, Column]:
    """The longest rule that fits (host and path joined) and its verdict; null if none fits."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for says, name, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        rule, verdict = F.when(fits, name + start).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def with_domains(df: DataFrame) -> DataFrame:
    """`df` with the suffix and the registered domain of its column `host`."""
    labels = F.split("host", r"\.")
    country = (F.size(labels) > 2) & (F.length(F.element_at(labels, -1)) == 2) & F.element_at(
        labels, F.when(F.size(labels) > 1, -2).otherwise(-1)).isin(*SECOND_LEVEL)
    return (df.withColumn("suffix", F.when(country, F.substring_index("host", ".", -2))
                          .otherwise(F.substring_index("host", ".", -1)))
            .withColumn("domain", F.when(country, F.substring_index("host", ".", -3))
                        .otherwise(F.substring_index("host", ".", -2))))


def shrunk(children: DataFrame, prior: Column) -> DataFrame:
    """`children` (columns n, bad) with posterior `mean` and `weight`, given each one's prior mean.

    The prior's weight is the one at which siblings would differ as much as
    they do: with the intra-class correlation r, it is 1 / r - 1.
    """
    p = F.least(F.greatest(prior, F.lit(1e-6)), F.lit(1 - 1e-6))
    rows = children.withColumn("__p", p)
    spread = F.sum(F.pow(F.col("bad") - F.col("n") * F.col("__p"), 2) / (F.col("n") * F.col("__p") * (1 - F.col("__p"))))
    spare = F.sum("n") - F.count("*")
    r = F.when(spare > 0, (spread - F.count("*")) / spare).otherwise(0.5)
    fitted = rows.where("n > 0").agg(F.least(F.greatest(F.coalesce(r, F.lit(0.5)), F.lit(0.001)), F.lit(0.5)).alias("__r"))
    strength = 1 / F.col("__r") - 1
    return (rows.crossJoin(F.broadcast(fitted))  # one row
            .withColumn("weight", F.col("n") + strength)
            .withColumn("mean", (F.col("bad") + strength * F.col("__p")) / F.col("weight")).drop("__p", "__r"))


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """Posterior bad share of each host: host, n, bad, mean, lower.

    `outcomes` has `host` and `bad` (1 or 0, null for pages without a label).
    Hosts without labels take after their domain. An empty table gives none.
    """
    # Written once: each level below reads these counts several times.
    hosts = checkpointed(with_domains(outcomes.groupBy("host").agg(
        F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).cast("double").alias("bad"))))
    sums = [F.sum("n").alias("n"), F.sum("bad").alias("bad")]
    domains = hosts.groupBy("suffix", "domain").agg(*sums)
    suffixes = domains.groupBy("suffix").agg(*sums)
    overall = suffixes.agg(((F.sum("bad") + 1) / (F.sum("n") + 2)).alias("overall"))
    by_suffix = shrunk(suffixes.crossJoin(F.broadcast(overall)), F.col("overall")).select(
        "suffix", F.col("mean").alias("suffix_mean"))
    by_domain = shrunk(domains.join(by_suffix, "suffix"), F.col("suffix_mean")).select(
        "domain", F.col("mean").alias("domain_mean"))
    mean, weight = F.col("mean"), F.col("weight")
    return shrunk(hosts.join(by_domain, "domain"), F.col("domain_mean")).select(
        "host", "n", "bad", "mean",
        F.greatest(mean - BOUND_DEVIATIONS * F.sqrt(mean * (1 - mean) / (weight + 1)), F.lit(0.0)).alias("lower"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules=URL_RULES) -> DataFrame:
    """`pages` (with `url`) with host, path, rule and verdict.

    A fitting rule decides; else the host is blocked if its reputation's lower
    bound is above BLOCK_ABOVE. Null URLs have an empty host like any other.
    """
    host, path = url_parts(F.col("url"))
    rule, says = matching_rule(F.col("host"), F.col("path"), rules)
    judged = pages.withColumn("host", host).withColumn("path", path).withColumn("rule", rule).withColumn("__says", says)
    blocked = host_reputation(outcomes).where(F.col("lower") > BLOCK_ABOVE).select("host", F.lit("block").alias("__host"))
    return judged.join(blocked, "host", "left").withColumn(
        "verdict", F.coalesce("__says", "__host", F.lit("allow"))).drop("__says", "__host")


def letters_hash(text: Column) -> Column:
    """Identity of a text by its letters alone, of whatever script."""
    return F.xxhash64(F.regexp_replace(text, r"[^\p{L}\p{M}]+", ""))


def page_outcomes(pages: DataFrame, documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Host and outcome of each page. A page is bad (1) if most labelled documents
    with the text of its article are toxic or of low quality; null without labels."""
    article = F.substring_index(F.substring_index(F.substring_index("html", "</h1>", -1), "</article>", 1), "<footer", 1)
    letters = F.regexp_replace(article, "<[^>]*+>|&#?[A-Za-z0-9]++;", "")
    labelled = documents.select("doc_id", letters_hash(F.col("text")).alias("__text")).join(labels, "doc_id")
    bad = F.when((F.col("toxic") == 1) | (F.col("quality") == 0), 1).otherwise(0)
    texts = labelled.groupBy("__text").agg(F.round(F.avg(bad)).cast("int").alias("bad"))
    return pages.select(url_parts(F.col("url"))[0].alias("host"), letters_hash(letters).alias("__text")).join(
        texts, "__text", "left").select("host", "bad")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to fetch each page's URL, by rule or by its host's reputation."""
    pages, documents, labels = (read_table(spark, folder, t) for t in ("pages", "documents", "labels"))
    outcomes = page_outcomes(pages.select("url", "html"), documents.select("doc_id", "text"), labels)
    return judge_urls(pages.select("page_id", "url"), outcomes).select("page_id", "host", "path", "rule", "verdict")
