"""URL filtering: hand-written rules first, then a classifier on lexical features.

The classifier is a set of gradient-boosted trees. It learns from the URLs that
the rules decide and judges those that no rule fits, so a short rule list grows
into a verdict for every address.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.llm.storage import stored
from pulsegrid.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Host, start of the path, verdict.
RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]

FEATURES = ["n_chars", "depth", "digit_ratio", "entropy", "n_params", "n_host_parts", "n_hyphens",
            "path_chars", "suffix_share", "suffix_blocked"]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path. Both are empty without ``://``."""
    pattern = r"://([^/?#]*)([^?#]*)"
    return (F.translate(F.coalesce(F.regexp_extract(url, pattern, 1), F.lit("")), UPPER, LOWER),
            F.coalesce(F.regexp_extract(url, pattern, 2), F.lit("")))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, as text, and its verdict; null where none fits.
    A rule fits its host and all subdomains when the path begins with the rule's."""
    text = verdict = F.lit(None).cast("string")
    for domain, start, says in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(start)
        text = F.when(fits, domain + start).otherwise(text)
        verdict = F.when(fits, says).otherwise(verdict)
    return text, verdict


def _count(text: Column, char: str) -> Column:
    return F.length(text) - F.length(F.translate(text, char, ""))


def _entropy(text: Column) -> Column:
    """Bits per character over letters, digits and URL punctuation."""
    total = F.lit(0.0)
    for char in LOWER + "0123456789/.-_?=&%:#":
        share = _count(text, char) / F.length(text)
        total = total - F.when(share > 0, share * F.log2(share)).otherwise(0.0)
    return total


def lexical_features(urls: DataFrame) -> DataFrame:
    """``urls`` (url, host, path) with every feature that the text alone gives."""
    url = F.translate(F.coalesce("url", F.lit("")), UPPER, LOWER)
    size = F.greatest(F.length(url), F.lit(1))
    return urls.withColumns({
        "n_chars": F.length(url),
        "depth": _count(F.col("path"), "/"),
        "digit_ratio": (F.length(url) - F.length(F.translate(url, "0123456789", ""))) / size,
        "entropy": F.when(F.length(url) > 0, _entropy(url)).otherwise(0.0),
        "n_params": F.when(F.instr(url, "?") > 0, 1 + _count(url, "&")).otherwise(0),
        "n_host_parts": 1 + _count(F.col("host"), "."),
        "n_hyphens": _count(F.col("host"), "-"),
        "path_chars": F.length("path"),
        "suffix": F.substring_index("host", ".", -1),
    })


def with_suffix_statistics(urls: DataFrame) -> DataFrame:
    """``urls`` with the share of all URLs under the same host suffix and the share of
    blocked ones among those that a rule decides, for every suffix there is."""
    stats = stored(urls.groupBy("suffix").agg(
        F.count(F.lit(1)).alias("n"), F.count("rule_verdict").alias("decided"),
        F.count_if(F.col("rule_verdict") == "block").alias("blocked")), "url-suffixes")
    return urls.join(stats.select("suffix", (F.col("n") / stats.agg(F.sum("n")).scalar()).alias("suffix_share"),
                                  ((F.col("blocked") + 1) / (F.col("decided") + 2)).alias("suffix_blocked")), "suffix")


def judge_urls(urls: DataFrame, rules: list[tuple[str, str, str]] = RULES, training_rows: int = 20_000) -> DataFrame:
    """``urls`` (page_id, url) with host, path, the ``rule`` that fits best and the
    ``verdict``, allow or block.

    Where no rule fits, the trees decide. They are trained on at most
    ``training_rows`` distinct URLs that rules decide, drawn by hash. If those hold
    one verdict only, it goes for all; without any, URLs are allowed. Null and
    malformed URLs have an empty host and path and are judged like the rest.
    """
    host, path = url_parts(F.col("url"))
    urls = urls.select("page_id", "url").withColumns({"host": host, "path": path})
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    urls = urls.withColumns({"rule": rule, "rule_verdict": verdict})
    described = with_suffix_statistics(lexical_features(urls))
    sample = (described.where("rule_verdict IS NOT NULL").dropDuplicates(["url"])
              .orderBy(F.xxhash64("url"), "url").limit(training_rows)
              .select(*FEATURES, (F.col("rule_verdict") == "block").cast("double").alias("label")).cache())
    labels = [r["label"] for r in sample.select("label").distinct().collect()]
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    if len(labels) < 2:
        guess = F.lit("block" if labels == [1.0] else "allow")
    else:
        trees = GBTClassifier(maxIter=10, maxDepth=4, seed=7).fit(assembler.transform(sample))
        described = trees.transform(assembler.transform(described))
        guess = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    sample.unpersist()
    return described.select("page_id", "host", "path", "rule",
                            F.coalesce("rule_verdict", guess).alias("verdict"))


def url_verdicts_job(spark: SparkSession, root: str) -> DataFrame:
    """An allow or block verdict for the URL of every page."""
    return judge_urls(read_table(spark, root, "pages", ["page_id", "url"]))
