"""URL filter: explicit host and path rules first, gradient-boosted trees on lexical features for the rest."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patchframe.llm.tables import read_table

# (verdict, host, path) of the site rules; a rule also covers all subdomains of its host.
SITE_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]
TRAINING_ROWS = 20_000
FEATURES = ["url_length", "host_length", "depth", "labels", "digit_ratio", "hyphens", "entropy", "parameters",
            "secure", "suffix_block_rate", "suffix_share"]


def url_parts(url: str) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty when it is null or has no ``://``."""
    start = F.instr(F.col(url), "://")
    rest = F.when(start > 0, F.col(url).substr(start + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), path


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> tuple[Column, Column]:
    """Name and verdict of the longest rule that fits; nulls when none does."""
    name = verdict = F.lit(None).cast("string")
    for decision, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        name = F.when(fits, rule_host + rule_path).otherwise(name)
        verdict = F.when(fits, decision).otherwise(verdict)
    return name, verdict


def lexical_features(pages: DataFrame) -> DataFrame:
    """Add the numeric features that need nothing but the URL itself (columns url, host, path)."""
    url = F.coalesce(F.col("url"), F.lit(""))
    length = F.greatest(F.length(url), F.lit(1))
    entropy = F.expr("""aggregate(array_distinct(split(coalesce(url, ''), '')), 0D, (total, c) -> total
        - if(c = '', 0D, (length(url) - length(replace(url, c, ''))) / length(url)
                          * log2((length(url) - length(replace(url, c, ''))) / length(url))))""")
    return pages.withColumns({
        "url_length": F.length(url).cast("double"),
        "host_length": F.length("host").cast("double"),
        "depth": F.regexp_count("path", F.lit("/[^/]")).cast("double"),
        "labels": F.size(F.split("host", r"\.")).cast("double"),
        "digit_ratio": F.regexp_count(url, F.lit("[0-9]")) / length,
        "hyphens": F.regexp_count("host", F.lit("-")).cast("double"),
        "entropy": F.coalesce(entropy, F.lit(0.0)),
        "parameters": F.regexp_count(url, F.lit("[?&][^=&#]+=")).cast("double"),
        "secure": url.startswith("https:").cast("double"),
        "suffix": F.regexp_extract("host", r"[^.]*$", 0),
    })


def suffix_statistics(pages: DataFrame) -> DataFrame:
    """Per host suffix: smoothed share of blocked among its labelled URLs, and its share of all URLs (log)."""
    blocked, labelled = F.sum((F.col("known") == "block").cast("int")), F.count("known")
    counts = pages.groupBy("suffix").agg(F.coalesce(blocked, F.lit(0)).alias("blocked"), labelled.alias("labelled"),
                                         F.count("*").alias("urls"))
    return counts.select("suffix", ((F.col("blocked") + 5) / (F.col("labelled") + 10)).alias("suffix_block_rate"),
                         F.log1p("urls").alias("suffix_share"))


def filter_urls(pages: DataFrame, rules: list[tuple[str, str, str]] = SITE_RULES, key: str = "page_id",
                url: str = "url", training_rows: int = TRAINING_ROWS, seed: int = 7) -> DataFrame:
    """Decide for every URL whether to crawl it.

    The longest fitting rule decides. URLs that rules decide are also the
    labelled examples from which boosted trees learn to judge the others. The
    trees are fitted on at most ``training_rows`` labelled URLs, those with the
    smallest hash; suffix statistics cover all URLs. Returns key, host, path, rule,
    verdict and block_probability (null where a rule decided). Without examples of
    both verdicts the others are allowed. Null URLs and URLs without ``://`` have an
    empty host and path and are judged by the trees; repeated rows stay.
    """
    host, path = url_parts(url)
    parts = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), host.alias("host"), path.alias("path"))
    rule, known = matching_rule(F.col("host"), F.col("path"), rules)
    described = lexical_features(parts.withColumns({"rule": rule, "known": known}))
    described = described.join(suffix_statistics(described), "suffix")
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    examples = (described.filter("known is not null").orderBy(F.xxhash64("url"), "url").limit(training_rows)
                .select(*FEATURES, (F.col("known") == "block").cast("double").alias("label")))
    examples = vectors.transform(examples).select("features", "label").persist()
    if examples.select("label").distinct().count() == 2:
        trees = GBTClassifier(maxIter=12, maxDepth=4, maxBins=32, stepSize=0.3, seed=seed).fit(examples)
        judged = trees.transform(vectors.transform(described))
        chance = vector_to_array("probability")[1]
    else:
        judged, chance = described, F.lit(0.0)
    examples.unpersist()
    return judged.select(
        F.col("key").alias(key), "host", "path", "rule",
        F.coalesce("known", F.when(chance >= 0.5, "block").otherwise("allow")).alias("verdict"),
        F.when(F.col("known").isNull(), chance).alias("block_probability"))


def filter_pages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Judge the address of every crawled page."""
    return filter_urls(read_table(spark, source_dir, "pages"))
