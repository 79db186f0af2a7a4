"""URL filter: explicit host and path rules first, then a classifier for the rest.

The classifier is a logistic regression on hashed character n-grams of host
and path, trained from a small table of labelled URLs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.tables import table, without

#: (host, path prefix, verdict). A rule fits its host and all subdomains; the longest fitting rule wins.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)

#: Host names of made-up sites to block and to allow, from which the labelled URLs are put together.
BLOCKED_SITES = """cheap-pills cheapmeds pills-online buy-viagra rx-pharmacy discount-pills diet-pills free-bets best-casino
online-casino poker-bonus betting-tips free-slots jackpot-bets spam-farm link-farm seo-spam article-spam content-farm ads-track
ad-tracker click-ads pop-ads adserver track-click free-money fast-loans payday-loan crypto-doubler get-rich hot-singles xxx-videos
adult-cams porn-tube sexy-chat free-download-crack warez-keys serial-crack fake-watches replica-bags""".split()
ALLOWED_SITES = """wikipedia museum city-library weather university physics-notes cooking gardening travel-diary local-news
openstreetmap history astronomy railways chess-club birdwatch theatre orchestra school-board parliament research-lab open-data
river-trust mountain-guide bakery bookshop cinema-review python-docs linux-wiki health-service hospital football sailing poetry
northern-herald station thornton heather reading-group therapist nation gathering""".split()

#: Hosts that say nothing about their pages: urls to block and to allow both lie there and differ by path alone.
NEUTRAL_HOSTS = "files.neutral.org static.pages.net cdn.hosting.com my.webspace.org users.example.org docs.storage.com".split()


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The small labelled table (url, blocked): each site under several prefixes, endings and paths, and as a path on neutral hosts."""
    shapes = [("", "org", "/en/{}"), ("www.", "net", "/{}.html"), ("blog.", "com", "/de/{}/"), ("m.", "org", "/fr/{}?page=2")]
    rows = [(f"https://{front}{site}.{'example.' if (i + k) % 2 else ''}{end}{path.format(1000 + 37 * i)}", float(bad))
            for bad, sites in ((1, BLOCKED_SITES), (0, ALLOWED_SITES)) for i, site in enumerate(sites)
            for k, (front, end, path) in enumerate(shapes)]
    told = ["/{}/{}.html", "/en/{}/{}", "/{}/1000/{}/"]
    rows += [(f"https://{host}{told[(i + k) % 3].format(site, sites[(i + k + 1) % len(sites)])}", float(bad))
             for bad, sites in ((1, BLOCKED_SITES), (0, ALLOWED_SITES)) for i, site in enumerate(sites)
             for k, host in enumerate(NEUTRAL_HOSTS)]
    return spark.createDataFrame(rows, "url string, blocked double").coalesce(1)


def with_parts(urls: DataFrame) -> DataFrame:
    """Adds ``host`` (A-Z lower-cased) and ``path``; both are empty for null or a url without ``://``."""
    url = F.coalesce("url", F.lit(""))
    part = lambda i: F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i)
    lower = F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return without(urls, "host", "path").withColumns({"host": lower, "path": part(2)})


def rule_for(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """The longest fitting rule as text and its verdict; null where none fits."""
    found, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule_host, prefix, says in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(prefix)
        found = F.when(fits, F.lit(rule_host + prefix)).otherwise(found)
        verdict = F.when(fits, F.lit(says)).otherwise(verdict)
    return found, verdict


def with_ngrams(urls: DataFrame) -> DataFrame:
    """Characters of host and path, framed so that beginnings and ends count; digits all read as 0."""
    frame = lambda c: F.filter(F.split(F.regexp_replace(F.concat(F.lit("^"), c, F.lit("$")), "[0-9]", "0"), ""), lambda x: x != "")
    return with_parts(urls).withColumns({"__host": frame(F.col("host")), "__path": frame(F.col("path"))})


def train(labelled: DataFrame, buckets: int = 1 << 12) -> PipelineModel:
    """Fits the classifier to labelled urls (url, blocked). Meant for a small table, fully read on every pass."""
    stages, features = [], []
    for part in ("host", "path"):
        for n in (3, 4):
            name = f"__{part}{n}"
            stages += [NGram(n=n, inputCol=f"__{part}", outputCol=f"{name}_grams"),
                       HashingTF(numFeatures=buckets, binary=True, inputCol=f"{name}_grams", outputCol=name)]
            features.append(name)
    stages += [VectorAssembler(inputCols=features, outputCol="__features"),
               LogisticRegression(featuresCol="__features", labelCol="blocked", predictionCol="__blocked",
                                  rawPredictionCol="__raw", probabilityCol="__probability", regParam=0.01, maxIter=20)]
    return Pipeline(stages=stages).fit(with_ngrams(labelled))


def judge_urls(urls: DataFrame, model: PipelineModel, rules=RULES) -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule`` and ``verdict`` (allow or block): the rule's, else the classifier's.

    A url without host says nothing and is allowed. Columns named like added ones are replaced.
    """
    scored = model.transform(with_ngrams(without(urls, "rule", "verdict", "blocked")))
    rule, says = rule_for(F.col("host"), F.col("path"), rules)
    guess = F.when((F.col("__blocked") == 1) & (F.col("host") != ""), "block").otherwise("allow")
    return scored.withColumns({"rule": rule, "verdict": F.coalesce(says, guess)}).drop(
        *[c for c in scored.columns if c.startswith("__")])


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, fitting rule and verdict for every url of ``pages``."""
    model = train(labelled_urls(spark))
    return judge_urls(table(spark, folder, "pages").select("page_id", "url"), model)
