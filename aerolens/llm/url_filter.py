"""Allow or block URLs: explicit host and path rules first, then a learned model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.sources.tables import table_path

# (host and path, verdict); a rule holds for its host and every subdomain.
RULES = (
    ("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
    ("net/es/", "block"), ("net/fr/", "block"),
)

# Labelled URLs the model learns from, made up to show typical host words of each kind.
BLOCKED_URLS = """
casino-royal.example/play online-casino.example/slots best-casino.example/bonus poker-win.example/table win-money.example/now
lucky-slots.example/spin jackpot-win.example/free free-bets.example/odds sports-bets.example/live betting-tips.example/today
cheap-pills.example/order diet-pills.example/buy pills-online.example/shop cheap-meds.example/offer pharmacy-deal.example/pills
spam-links.example/page link-farm.example/list seo-farm.example/links spam-mail.example/send content-farm.example/post
ads-server.example/click track-ads.example/pixel ad-track.example/banner click-ads.example/go popup-ads.example/show
adult-video.example/watch adult-chat.example/live xxx-adult.example/free sexy-cams.example/adult hot-adult.example/pics
payday-loan.example/fast cheap-loans.example/apply replica-watch.example/cheap free-crypto.example/win get-rich.example/money
""".split()
ALLOWED_URLS = """
news.example/en/2021/economy daily-news.example/world/article www.city-library.example/catalogue/12 blog.gardening.example/roses
museum.example/visit/hours university.example/research/physics www.school.example/lessons/4 recipes.example/bread/sourdough
weather.example/forecast/north docs.software.example/guide/install wiki.history.example/en/rome travel.example/fr/paris
health-service.example/advice/flu www.government.example/forms/tax science-journal.example/volume/8 m.radio.example/programme/9
forum.cycling.example/thread/77 music.example/albums/1999 shop.books.example/item/5 blog.theatre.example/de/review
bank.example/branches/map www.football-club.example/fixtures trains.example/timetable/west art-gallery.example/es/exhibits
parks.example/trails/lake code-review.example/merge/31 language-course.example/level/2 www.hospital.example/wards
observatory.example/stars/list farm-museum.example/tickets old-maps.example/atlas/3 the-herald.example/opinion/14
photo-archive.example/1950 www.town-council.example/minutes coffee-house.example/menu blog.mathematics.example/proofs
""".split()


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty if it is null or has no ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", 1), F.regexp_extract(
        url, r"(?s)^.*?://([^/?#]*)([^?#]*)", 2)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(F.coalesce(rest[0], F.lit("")), upper, lower), F.coalesce(rest[1], F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """(rule, verdict) of the longest rule that fits, else null."""
    choices = []
    for rule, verdict in sorted(rules, key=lambda r: -len(r[0])):
        rule_host, slash, rule_path = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rule_path)
        choices.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*choices) if choices else F.lit(None).cast("struct<rule:string,verdict:string>")


def _characters(host: Column, path: Column) -> Column:
    """The URL as single characters, numbers alike, with a mark at both ends."""
    return F.split(F.regexp_replace(F.concat(F.lit("^"), host, path, F.lit("$")), r"\d+", "0"), "")


def example_labels(spark: SparkSession) -> DataFrame:
    """The labelled URLs above as a table: url, blocked."""
    urls = F.array(*(F.struct(F.lit(f"http://{u}").alias("url"), F.lit(label).alias("blocked"))
                     for label, group in ((True, BLOCKED_URLS), (False, ALLOWED_URLS)) for u in group))
    return spark.range(1, numPartitions=1).select(F.inline(urls))


def train(labelled: DataFrame) -> PipelineModel:
    """Logistic regression on hashed character 3-grams of host and path.

    ``labelled`` has ``url`` and ``blocked`` (boolean); other columns are
    ignored, rows with a null in either are left out and repeated rows weigh
    more. Without any row left, fitting fails.
    """
    known = labelled.select("url", F.col("blocked").cast("double").alias("label")).dropna()
    return Pipeline(stages=[
        NGram(n=3, inputCol="characters", outputCol="grams"),
        HashingTF(numFeatures=1 << 14, binary=True, inputCol="grams", outputCol="features"),
        LogisticRegression(regParam=0.02, predictionCol="spam_class", maxIter=50),
    ]).fit(known.select("label", _characters(*url_parts(F.col("url"))).alias("characters")))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, labelled: DataFrame | None = None) -> DataFrame:
    """Verdict for every page URL: page_id, host, path, rule, verdict, spam (the model's probability).

    ``pages`` has ``page_id`` and ``url``; other columns are ignored. The
    longest fitting rule decides; without one, ``rule`` is null and the model
    does. It learns from ``labelled`` (see ``train``), by default from
    ``example_labels``. A null URL, or one without ``://``, has an empty host
    and path and is judged by these. Repeated rows each get their verdict; an
    empty table gives an empty result.
    """
    from pyspark.ml.functions import vector_to_array

    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    parts = parts.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules))
    model = train(example_labels(pages.sparkSession) if labelled is None else labelled)
    scored = model.transform(parts.withColumn("characters", _characters(F.col("host"), F.col("path"))))
    return scored.select("page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce(
        "found.verdict", F.when(F.col("spam_class") == 1, "block").otherwise("allow")).alias("verdict"),
        vector_to_array("probability")[1].alias("spam"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict for the URL of every page of ``pages``."""
    return judge_urls(spark.read.parquet(table_path(data_dir, "pages")))
