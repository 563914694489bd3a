"""URL filter: rules for hosts and paths, and a classifier for the rest.

The classifier is a logistic regression on hashed character n-grams of host and
path, trained on a small table of labelled URLs. All steps are DataFrame
operations.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Verdict, host and path prefix. A rule holds for the host and its subdomains.
Rule = tuple[str, str, str]
RULES: tuple[Rule, ...] = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

#: Made-up names of sites that a text corpus wants and of sites that it doesn't.
WANTED_NAMES = """
citynews library university museum recipes cyclists encyclopedia weather journal government travelnotes
school bookreviews science stories railway engineer lawcourts farmers theatre languages hospital newspaper
gardening history astronomy chemistry parliament orchestra photography architecture kitchen mountains rivers
teachers parents hiking sailing football chess painting poetry grammar dictionary software manuals reference
research institute foundation council village harbour airport bridge forest ocean climate energy housing
insurance pension nursing dentist pharmacy animals birds insects fossils bakery cheese coffee travel hotel
tennis running swimming knitting woodwork electronics radio cinema festival folklore philosophy economics
""".split()
UNWANTED_NAMES = """
casino online-casino casino-bonus casino-slots free-bets best-bets betting sports-bet poker jackpot-win
lottery-prize free-spins adult adult-videos adult-dating xxx xxx-cams porn porn-tube sex-chat hot-girls
cheap-pills buy-pills viagra-shop spam spam-links link-farm seo-backlinks ad-tracker ads-click popup-ads
payday-loans fast-loans free-iphone winner-claim replica-watches crack-keygen warez-download crypto-doubler
""".split()
#: The same hosts and paths around all names, so that only the name tells them apart.
_AROUND = ("http://www.{}.com/en/12", "https://{}.org/", "http://blog.{}.net/fr/7.html", "https://m.{}.com/de/345/")

_LOWER = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
_BUCKETS = 1 << 14
_GRAMS = (3, 4)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, lower-cased, and path; both empty for null and without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*).*$"
    found = F.coalesce(F.contains(url, F.lit("://")), F.lit(False))
    host = F.when(found, F.translate(F.regexp_extract(url, parts, 1), *_LOWER)).otherwise("")
    return host, F.when(found, F.regexp_extract(url, parts, 2)).otherwise("")


def rule_for(host: Column, path: Column, rules: tuple[Rule, ...]) -> tuple[Column, Column]:
    """Name and verdict of the longest rule that fits; null if none does."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for kind, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        # Later, longer rules are asked first.
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        name = F.when(fits, rule_host + rule_path).otherwise(name)
        verdict = F.when(fits, kind).otherwise(verdict)
    return name, verdict


def _with_grams(urls: DataFrame) -> DataFrame:
    """Character n-grams of ``host`` and ``path``, marked by where they come from."""

    def grams(column: str, mark: str, n: int) -> Column:
        text = F.concat(F.lit("^"), F.col(column), F.lit("$"))
        places = F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1)))
        # A lambda's argument is computed once, a column in it for every place.
        each = lambda t: F.transform(places, lambda i: F.concat(F.lit(mark), t.substr(i, F.lit(n))))
        return F.flatten(F.transform(F.array(text), each))

    every = [grams(column, mark, n) for column, mark in (("host", "h"), ("path", "p")) for n in _GRAMS]
    return urls.withColumn("grams", F.concat(*every))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The built-in training table: ``url`` and ``label`` (1: unwanted)."""
    rows = [
        (around.format(name), label)
        for names, label in ((WANTED_NAMES, 0.0), (UNWANTED_NAMES, 1.0))
        for name in names
        for around in _AROUND
    ]
    return spark.createDataFrame(rows, "url string, label double")


def fit_url_classifier(labelled: DataFrame) -> PipelineModel:
    """Train on a small table of ``url`` and ``label`` (1: unwanted); both labels must occur."""
    host, path = split_url(F.col("url"))
    rows = _with_grams(labelled.select(host.alias("host"), path.alias("path"), "label")).coalesce(1)
    hashing = HashingTF(numFeatures=_BUCKETS, binary=True, inputCol="grams", outputCol="features")
    return Pipeline(stages=[hashing, LogisticRegression(regParam=0.01, maxIter=50)]).fit(rows)


def filter_urls(
    pages: DataFrame,
    rules: tuple[Rule, ...] = RULES,
    labelled: DataFrame | None = None,
    key: str = "page_id",
    url: str = "url",
) -> DataFrame:
    """``host``, ``path``, ``rule`` and ``verdict`` (allow or block) of every row.

    The longest rule that fits decides; where none does, ``rule`` is null and the
    classifier blocks what it finds more likely unwanted. ``score`` is its
    probability of that, for all rows. A null or broken URL has an empty host and
    path. Repeated rows are judged each by itself; other columns are ignored.
    """
    model = fit_url_classifier(labelled_urls(pages.sparkSession) if labelled is None else labelled)
    host, path = split_url(F.col(url))
    rows = pages.select(F.col(key).alias("key"), host.alias("host"), path.alias("path"))
    judged = model.transform(_with_grams(rows)).withColumn("score", vector_to_array("probability")[1])
    rule, verdict = rule_for(F.col("host"), F.col("path"), rules)
    other = F.when(F.col("score") > 0.5, "block").otherwise("allow")
    return judged.select(
        F.col("key").alias(key), "host", "path", rule.alias("rule"), F.coalesce(verdict, other).alias("verdict"), "score"
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages a crawl should keep, by their URL."""
    return filter_urls(spark.read.parquet(f"{data_dir}/pages.parquet"))
