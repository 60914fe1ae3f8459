"""URL filtering by rules, and by two character models where no rule fits.

Rules name a host (with its subdomains) and the beginning of a path; the longest fitting one decides.
The URLs that rules judge train two variable-order Markov models of characters, one for accepted and
one for rejected URLs: each context's counts are smoothed with the next shorter context's
probabilities. Another URL is judged by its mean log-likelihood difference, against a threshold
calibrated on the judged ones. Counts cover all URLs and stay in tables, whatever their number.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.llm.groups import Scratch

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
ORDER = 5        # characters of the longest context and the next one together
SMOOTHING = 2.0  # weight of the shorter context's probability, in characters
ALPHABET = 100
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, A-Z lower-cased, and path; both empty for NULL and where there is no ``://``."""
    def part(k: int) -> Column:
        return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def fitting_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest of ``rules`` that fits, or NULL."""
    def fits(rule: str) -> Column:
        domain, start = rule[:rule.index("/")], rule[rule.index("/"):]
        return ((host == domain) | host.endswith("." + domain)) & path.startswith(start)
    longest = sorted(rules, key=lambda r: (-len(r), r))
    return F.coalesce(*[F.when(fits(r), F.lit(r)) for r in longest])


def gram_evidence(grams: DataFrame) -> DataFrame:
    """``gram, evidence``: log ratio of the last character's probability after the ones before it,
    in accepted against rejected text. ``grams`` has ``gram, good, bad`` (counts)."""
    table = grams.withColumns({f"p_{c}": F.lit(1.0 / ALPHABET) for c in ("good", "bad")})
    for k in range(1, ORDER + 1):
        for name, key in (("n", F.substring("gram", ORDER + 1 - k, k)), ("all", F.substring("gram", ORDER + 1 - k, k - 1))):
            sums = grams.groupBy(key.alias(name)).agg(*[F.sum(c).alias(f"{name}_{c}") for c in ("good", "bad")])
            table = table.withColumn(name, key).join(sums, name)
        table = table.select("gram", *[((F.col(f"n_{c}") + SMOOTHING * F.col(f"p_{c}")) / (F.col(f"all_{c}") + SMOOTHING))
                                       .alias(f"p_{c}") for c in ("good", "bad")])
    return table.select("gram", (F.log("p_good") - F.log("p_bad")).alias("evidence"))


def judge_urls(pages: DataFrame, rules=RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict, evidence`` for every row of ``pages`` (``page_id, url``).

    ``rule`` is NULL where the models decide; ``evidence`` is above 0 for what looks accepted. Without
    judged URLs of both kinds there is nothing to compare, and other URLs are allowed.
    """
    scratch = Scratch(pages.sparkSession, "url-filter")
    host, path = url_parts(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn(
        "rule", fitting_rule(F.col("host"), F.col("path"), rules))
    ruled = reduce(lambda a, r: F.when(F.col("rule") == r, rules[r]).otherwise(a), rules, F.lit(None).cast("string"))
    judged = scratch.write(judged.withColumn("ruled", ruled).withColumn("name", F.concat("host", "path")), "urls")
    names = judged.groupBy("name", "ruled").agg(F.count("*").alias("times"))
    padded = F.concat(F.lit("\x02" * (ORDER - 1)), F.translate("name", UPPER, LOWER), F.lit("\x03"))
    cut = names.withColumn("text", padded).select("name", "ruled", "times", F.explode(F.expr(
        f"transform(sequence(1, length(text) - {ORDER - 1}), i -> substring(text, i, {ORDER}))")).alias("gram"))
    grams = scratch.write(cut.groupBy("gram").agg(
        F.sum(F.when(F.col("ruled") == "allow", F.col("times")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("ruled") == "block", F.col("times")).otherwise(0)).alias("bad")), "grams")
    evidence = scratch.write(gram_evidence(grams), "evidence")
    scored = scratch.write(cut.join(evidence, "gram").groupBy("name", "ruled", "times").agg(F.avg("evidence").alias("mean")), "scores")

    def stats(kind: str) -> list[Column]:
        x = F.when(F.col("ruled") == kind, F.col("mean"))
        return [F.avg(x).alias(f"m_{kind}"), (F.coalesce(F.stddev(x), F.lit(0.0)) + 1e-6).alias(f"s_{kind}")]
    seen = scored.agg(*stats("allow"), *stats("block")).first()
    if seen.m_allow is None or seen.m_block is None:
        limit = float("-inf")
    else:  # as many standard deviations from either kind
        limit = (seen.m_allow * seen.s_block + seen.m_block * seen.s_allow) / (seen.s_allow + seen.s_block)
    means = scored.groupBy("name").agg(F.first("mean").alias("mean"))
    return judged.join(means, "name").select(
        "page_id", "host", "path", "rule",
        F.coalesce("ruled", F.when(F.col("mean") >= limit, "allow").otherwise("block")).alias("verdict"),
        (F.col("mean") - F.lit(limit if limit > float("-inf") else 0.0)).alias("evidence"))


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Verdicts on the URLs of all stored pages."""
    return judge_urls(spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url"))
