"""URL filtering by rules and, where none fits, by a learned model.

A rule names a host and a path beginning; it fits that host and all its
subdomains, and the longest fitting rule decides. Every other URL is judged by
a logistic regression on hashed character n-grams of host and path, trained
from a small table of labelled URLs. Features, scores and rules are DataFrame
functions, so URLs never leave the JVM.

Defined results: a null URL, or one without ``://``, has an empty host and
path and gets the model's verdict on those; repeated rows are judged alike;
extra columns are ignored; an empty table stays empty.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BUCKETS = 8192
LENGTHS = (3, 4, 5)
#: Host and path of each rule, and whether it allows or blocks.
RULES = (("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block"))
#: Small table of labelled URLs. The names are made up from words that such sites use: first ordinary ones, then sites for
#: gambling, adult content, medicine without prescription, link spam, tracking and doubtful offers.
ALLOWED = """city-library.test/events/12 www.river-news.test/2024/local/story.html gardening.test/tomatoes recipes.kitchen.test/soup/3
docs.compiler.test/en/guide university.test/physics/course museum.test/visit weather.test/north daily-herald.test/sport/9 wiki.maps.test/de/88
history-notes.test/fr/401 forum.cyclists.test/thread/7120 school-board.test/en/55 mountains.test/es/77 science-letters.test/paper/5
poems.test/en/31 trains.test/times hospital.test/contact health-office.test/advice bookshop.test/en/640 theatre.test/en/204
bakery.test/bread village-hall.test/hire orchestra.test/season aquarium.test/fish solar-energy.test/panels carpenter.test/oak
blog.traveller.test/lisbon football-club.test/fixtures open-data.test/tables harbour.test/ferry astronomy.test/moon choir.test/join
tax-advice.test/forms law-review.test/essay languages.test/verbs chess.test/openings farmers-market.test/stalls insurance.test/claims
mathematics.test/proofs photo-club.test/gallery radio.test/schedule bridge-engineering.test/steel nursery.test/plants vineyard.test/tour
adventure.test/trails address-book.test/help trackside.test/cafe betony.test/herbs winter-walks.test/map shopping-street.test/opening""".split()
BLOCKED = """grand-casino.test/play casinolive.test/tables www.mega-casino.test/bonus online-casino-games.test/en/2 lucky-slots.test/spin
jackpot-slots.test/win poker-room.test/deal videopoker.test/play sportsbetting.test/odds www.betting-tips.test/today bet-tonight.test/live
superbets.test/join horse-bets.test/odds roulette-wheel.test/spin bingo-jackpot.test/play adult-dating.test/meet www.adultcams.test/live
adult-movies.test/watch porn-tube.test/video pornlist.test/top xxx-clips.test/hot xxxcams.test/live sex-chat.test/girls nude-photos.test/hot
escort-girls.test/book diet-pills.test/order sleeping-pills.test/buy www.pillshop.test/cart viagra-express.test/buy cialis-order.test/now
pharmacy-no-prescription.test/buy steroids-shop.test/order spam-links.test/page/9 www.spamblog.test/post/7 link-spam.test/add buy-backlinks.test/seo
seo-links.test/directory popup-ads.test/show ads-network.test/serve www.adserver.test/banner ads.banners.test/click clicktracker.test/pixel
tracking-pixel.test/t.gif user-tracking.test/collect ad-tracking.test/r cheap-watches.test/sale replica-handbags.test/cheap cheapmeds.test/buy
free-iphone.test/claim free-gift-cards.test/win get-rich-fast.test/now payday-loans.test/apply instant-loan.test/cash miracle-cure.test/order
cracked-software.test/download free-keygen.test/crack warez.test/download""".split()


#: What sites of either kind have around their names.
PREFIXES = ("", "www.", "", "m.", "", "blog.")
DOMAINS = (".com", ".net", ".org", ".co.uk", ".info", ".example.com", ".example.net", ".hosting.com", ".de", ".io")
COMMON_PATHS = ("", "en/1/", "index.html", "de/2/", "fr/3/", "es/4/", "page/5")


def host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, with A-Z lower-cased."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def path(url: Column) -> Column:
    """What follows the host, up to a query or fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def ngram_buckets(text: Column, mark: str) -> Column:
    """The hash bucket of each character n-gram; ``mark`` keeps those of host and path apart."""
    edged = F.concat(F.lit("^"), text, F.lit("$"))

    def of_length(n: int) -> Column:
        starts = F.when(F.length(edged) >= n, F.sequence(F.lit(1), F.greatest(F.length(edged) - n + 1, F.lit(1)))).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.pmod(F.xxhash64(F.lit(mark), F.substr(edged, i, F.lit(n))), F.lit(BUCKETS)).cast("int"))

    return F.array_distinct(F.flatten(F.array(*[of_length(n) for n in LENGTHS])))


def features(host_name: Column, url_path: Column) -> Column:
    """Buckets of both parts; digits in a path say nothing about a site, so they count alike."""
    return F.array_distinct(F.concat(ngram_buckets(host_name, "host"), ngram_buckets(F.regexp_replace(url_path, r"\d+", "0"), "path")))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """``url, blocked``: the small table to learn from.

    Every site stands under several domains and with several paths, so that what sites of all kinds have in common,
    such as ``www.`` or ``.com``, doesn't speak for or against one.
    """
    rows = []
    for i, (url, blocked) in enumerate([(u, 0.0) for u in ALLOWED] + [(u, 1.0) for u in BLOCKED]):
        site, _, rest = url.replace("www.", "").partition(".test/")
        for k in range(6):
            page = rest if k % 3 == 0 else COMMON_PATHS[(i + k) % len(COMMON_PATHS)]
            rows.append((f"https://{PREFIXES[(i + k) % len(PREFIXES)]}{site}{DOMAINS[(i + 5 * k) % len(DOMAINS)]}/{page}", blocked))
    return spark.createDataFrame(rows, "url string, blocked double")


def train(labelled: DataFrame) -> tuple[float, list[float]]:
    """Intercept and bucket weights of the model for ``labelled(url, blocked)``."""
    # The outer transform works the buckets out once for each URL, not once for each place in its vector.
    wide = F.transform(F.array(features(host(F.col("url")), path(F.col("url")))), lambda on: F.transform(
        F.sequence(F.lit(0), F.lit(BUCKETS - 1)), lambda b: F.array_contains(on, b).cast("double")))[0]
    model = LogisticRegression(labelCol="blocked", regParam=0.01, standardization=False, maxIter=50).fit(
        labelled.select("blocked", array_to_vector(wide).alias("features")).coalesce(1))
    return model.intercept, [round(w, 6) for w in model.coefficients.toArray().tolist()]


def judge(pages: DataFrame, model: tuple[float, list[float]], rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict, blocked_chance`` for each row of ``pages(page_id, url)``."""
    split = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    fits = lambda h, p: ((F.col("host") == h) | F.col("host").endswith("." + h)) & F.col("path").startswith(p)
    longest = sorted(rules, key=lambda r: -len(r[0] + r[1]))
    rule = F.coalesce(*[F.when(fits(h, p), F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict"))) for h, p, v in longest])
    weights = pages.sparkSession.createDataFrame([(model[1],)], "weights array<double>")
    # One row of fixed size meets every page.
    scored = split.join(F.broadcast(weights)).withColumn("log_odds", F.aggregate(
        features(F.col("host"), F.col("path")), F.lit(model[0]), lambda total, b: total + F.get("weights", b)))
    chance = 1 / (1 + F.exp(-F.col("log_odds")))
    return scored.withColumn("r", rule).select(
        "page_id", "host", "path", F.col("r.rule").alias("rule"),
        F.coalesce("r.verdict", F.when(chance >= 0.5, "block").otherwise("allow")).alias("verdict"), chance.alias("blocked_chance"))


def query(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's URL."""
    return judge(read_table(spark, folder, "pages"), train(labelled_urls(spark)))
