"""URL filtering by rules and by the reputation of hosts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.llm.store import keep
from tallystar.sources.tables import read_parquet_table

# Rules of the crawl: verdict and host with path prefix.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
# A host is blocked when its rate of bad pages lies above this share with this many standard deviations to spare.
BAD_SHARE = 0.5
DEVIATIONS = 1.645
# Most pages that a prior is worth, however alike the other hosts are: many ordinary hosts do not excuse a bad one.
MOST_PRIOR_PAGES = 20.0

# Suffixes of several labels below which names are registered.
SUFFIXES = (
    "ac.jp", "ac.uk", "co.id", "co.il", "co.in", "co.jp", "co.kr", "co.nz", "co.th", "co.uk", "co.za", "com.ar", "com.au", "com.br", "com.cn", "com.co", "com.hk", "com.mx", "com.my",
    "com.pl", "com.sg", "com.tr", "com.tw", "com.ua", "com.vn", "edu.au", "gov.au", "gov.uk", "ne.jp", "net.au", "or.jp", "or.kr", "org.au", "org.br", "org.nz", "org.uk", "org.za",
)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return _ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def longest_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """The longest rule that fits the host or a parent domain of it and begins the path; null if none does."""
    fitting = F.lit(None).cast("string")
    for _, rule in sorted(rules, key=lambda r: len(r[1])):
        rule_host, slash, rest = rule.partition("/")
        fits = F.concat(F.lit("."), host).endswith(f".{rule_host}") & path.startswith(slash + rest)
        fitting = F.when(fits, F.lit(rule)).otherwise(fitting)
    return fitting


def registered_domain(host: Column, suffixes: tuple[str, ...] = SUFFIXES) -> Column:
    """The longest of ``suffixes`` that ends a host name, or else its last label, with the label before it; without a port."""
    name = F.regexp_replace(host, r":[0-9]*$", "")
    last = lambda labels: F.substring_index(name, ".", -labels)
    domain = last(2)
    for labels in sorted({suffix.count(".") + 1 for suffix in suffixes}):
        domain = F.when(last(labels).isin([s for s in suffixes if s.count(".") + 1 == labels]), last(labels + 1)).otherwise(domain)
    return domain


def host_reputation(outcomes: DataFrame, suffixes: tuple[str, ...] = SUFFIXES) -> DataFrame:
    """Posterior rate of bad pages per host from page outcomes (``host``, ``bad`` 0, 1 or null where unlabelled).

    A beta prior is handed down from all pages to the suffix, from there to the
    registered domain and on to the host. At each step the spread of the
    children's rates around their parents' sets how many pages the parent's
    rate is worth, up to ``MOST_PRIOR_PAGES``, so a host with few labelled pages stays close to its domain,
    and one with none takes over the domain's rate.

    Returns ``host``, ``labelled``, ``bad_rate`` (posterior mean) and
    ``bad_at_least`` (the mean less ``DEVIATIONS`` standard deviations).
    Rows with a null host take no part.
    """
    n_bad = (F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).cast("double").alias("bad"))
    hosts = keep(outcomes.where("host is not null").groupBy("host").agg(*n_bad), "hosts")
    hosts = hosts.withColumn("domain", registered_domain(F.col("host"), suffixes)).withColumn("suffix", F.regexp_replace("domain", r"^[^.]*\.", ""))
    totals = (F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    domains = hosts.groupBy("suffix", "domain").agg(*totals)
    # One more page of each outcome keeps the overall rate between 0 and 1.
    overall = hosts.agg(((F.coalesce(F.sum("bad"), F.lit(0)) + 1) / (F.coalesce(F.sum("n"), F.lit(0)) + 2)).alias("rate")).first()["rate"]
    suffixes = _posterior(domains.groupBy("suffix").agg(*totals).withColumn("prior", F.lit(overall)))
    domains = _posterior(domains.join(suffixes.select("suffix", F.col("rate").alias("prior")), "suffix"))
    hosts = _posterior(hosts.join(domains.select("domain", F.col("rate").alias("prior")), "domain"))
    deviation = F.sqrt(F.col("rate") * (1 - F.col("rate")) / (F.col("n") + F.col("prior_pages") + 1))
    return hosts.select("host", F.col("n").alias("labelled"), F.col("rate").alias("bad_rate"), (F.col("rate") - DEVIATIONS * deviation).alias("bad_at_least"))


def _posterior(children: DataFrame) -> DataFrame:
    """Add ``rate`` and ``prior_pages``, the weight of ``prior`` that fits the spread of the children's rates."""
    m, n, bad = F.col("prior"), F.col("n"), F.col("bad")
    spread = children.where("n > 0").agg(
        F.sum(n * F.pow(bad / n - m, F.lit(2)) / (m * (1 - m))).alias("seen"), F.count(F.lit(1)).alias("by_chance"), F.sum(n - 1).alias("pairs")
    ).first()
    # For a beta-binomial with weight w the spread is (pages - 1) / (w + 1) above that of chance.
    above = max(0.0, (spread["seen"] or 0.0) - spread["by_chance"]) / max(1, spread["pairs"] or 0)
    weight = MOST_PRIOR_PAGES if above <= 1 / (MOST_PRIOR_PAGES + 1) else max(1.0, 1 / above - 1)
    return children.withColumn("prior_pages", F.lit(weight)).withColumn("rate", (m * weight + bad) / (weight + n))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: tuple[tuple[str, str], ...] = RULES, suffixes: tuple[str, ...] = SUFFIXES) -> DataFrame:
    """Allow or block every page: by the longest rule that fits its url, else by its host's reputation.

    ``pages`` has ``page_id`` and ``url``; ``outcomes`` and ``suffixes`` are what
    ``host_reputation`` takes. A null url, or one without ``://``, has an empty host and path and is
    allowed, as is a host of which nothing is known. Repeated rows are judged
    each for themselves; other columns are left out.
    """
    verdict_of = F.create_map(*(F.lit(x) for verdict, rule in rules for x in (rule, verdict))) if rules else F.lit(None)
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    known = host_reputation(outcomes, suffixes).withColumnRenamed("host", "known_host")
    judged = parts.join(known, (F.col("host") == F.col("known_host")) & (F.col("host") != ""), "left")
    by_host = F.when(F.col("bad_at_least") > BAD_SHARE, "block").otherwise("allow")
    return judged.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules)).select(
        "page_id", "host", "path", "rule", F.when(F.col("rule").isNull(), by_host).otherwise(verdict_of[F.col("rule")] if rules else by_host).alias("verdict"), "labelled", "bad_rate"
    )


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """A verdict for every crawled url.

    A page's address ends in the number of the document taken from it. The page
    is bad when that document was labelled toxic or of low quality.
    """
    pages = read_parquet_table(spark, root, "pages").select("page_id", "url")
    labels = read_parquet_table(spark, root, "labels")
    bad = labels.groupBy("doc_id").agg(F.max(F.when((F.col("toxic") == 1) | (F.col("quality") == 0), 1).otherwise(0)).alias("bad"))
    document = F.regexp_extract(url_path(F.col("url")), r"/([0-9]{1,18})(?:\.html)?/?$", 1).try_cast("long")
    hosts = pages.select(url_host(F.col("url")).alias("host"), document.alias("doc_id"))
    return judge_urls(pages, hosts.join(bad, "doc_id", "left").select("host", "bad"))
