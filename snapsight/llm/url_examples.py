"""Synthetic labelled URLs, for users who have no training data of their own yet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    conv,
    explode,
    format_string,
    get,
    lit,
    lower,
    pmod,
    split,
    when,
)

# Keywords in the URLs of gambling, pharma, adult, scam, piracy and advertising sites.
BLOCKED_WORDS = """
    casino poker bets betting slots jackpot roulette lottery bonus winner
    pills viagra pharma cheap steroids porn xxx escort adult webcam
    spam scam phishing malware loans payday prize giveaway replica warez torrent crack keygen
    ads adserver track tracker clicks banner popup affiliate
""".split()
# Keywords in the URLs of benign sites.
BENIGN_WORDS = """
    news weather history science health nature research education university school
    library museum theatre gallery journal gazette herald chronicle archive dictionary
    reading writing learning cooking gardening hiking travel photos music northern
    southern council nation station foundation institute handbook reference wiki forum
    software manual mathematics strength athletics together thinking stable shore
""".split()

# These URL components are shared by both classes, so none of them predicts the label.
_SUBDOMAINS = ("", "www.", "m.", "blog.", "shop.")
_DOMAINS = (
    "com",
    "org",
    "net",
    "info",
    "de",
    "example.com",
    "example.org",
    "example.net",
)
_SECTIONS = ("", "/en", "/de", "/fr", "/es", "/page")
_SUFFIXES = ("", "/", ".html", ".php")


def generate_synthetic_urls(spark: SparkSession, num_triples: int = 1500) -> DataFrame:
    """Generate URLs with a ``blocked`` label, in triples that differ only in one keyword.

    The keyword is a blocked word, a benign word or a random string. The random strings train the
    model to allow unseen names.
    """
    is_blocked = col("kind") == "unwanted"

    def choose_by_hash(options: tuple[str, ...] | list[str], salt: str):
        choices = split(lit(" ".join(options)), " ")
        return get(choices, pmod(F.hash("id", lit(salt)), lit(len(options))))

    random_word = lower(conv(pmod(F.hash("id", lit("noise")), lit(1 << 31)), 10, 36))
    keyword = (
        when(is_blocked, choose_by_hash(BLOCKED_WORDS, "telling"))
        .when(col("kind") == "ordinary", choose_by_hash(BENIGN_WORDS, "telling"))
        .otherwise(random_word)
    )
    template_id = col("id") % 5
    neutral_word = choose_by_hash(BENIGN_WORDS, "neutral")
    site_name = (
        when(template_id == 0, keyword)
        .when(template_id == 1, concat_ws("-", keyword, neutral_word))
        .when(template_id == 2, concat_ws("-", neutral_word, keyword))
        .when(template_id == 3, concat(keyword, neutral_word))
        .otherwise(neutral_word)
    )
    page_number = pmod(F.hash("id"), lit(10_000)).cast("string")
    page_slug = when(template_id == 4, concat_ws("-", keyword, neutral_word))
    url = format_string(
        "https://%s%s.%s%s/%s%s",
        choose_by_hash(_SUBDOMAINS, "subdomain"),
        site_name,
        choose_by_hash(_DOMAINS, "domain"),
        choose_by_hash(_SECTIONS, "section"),
        page_slug.otherwise(page_number),
        choose_by_hash(_SUFFIXES, "ending"),
    )
    kinds = explode(lit(["unwanted", "ordinary", "meaningless"]))
    base_df = spark.range(num_triples, numPartitions=1).withColumn("kind", kinds)
    return base_df.select(url.alias("url"), is_blocked.alias("blocked"))
