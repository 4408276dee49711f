"""URL rules and host reputation.

Explicit rules decide first.  For all other URLs the host's share of bad pages decides:
few labelled pages say little about a host, so its share is drawn towards that of its
registered domain, the domain's towards its suffix, and the suffix's towards all pages,
by beta-binomial priors estimated from the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.llm.common import stored

# Suffixes of two labels under which names are registered.
TWO_LABEL_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "co.jp", "co.nz", "com.br", "com.mx", "co.in", "co.za")

# (verdict, host, path): the rule holds for the host, its subdomains and all paths below.
Rule = tuple[str, str, str]

LEVELS = ("suffix", "domain", "host")

# Words of pages that nobody wants in a corpus: pornography, gambling, pills and spam.
UNWANTED_WORDS = (
    "porno?|pornos|pornography|xxx|nudes?|milfs?|hentai|escorts?|camgirls?|webcamsex|casinos?|poker|jackpots?|roulette|bets|betting|gambling|"
    "sportsbook|viagra|cialis|levitra|tramadol|pills|payday|spam"
)
# Words that say so in an address, but not in running text.
UNWANTED_IN_URL = rf"(?<![a-z])(?:{UNWANTED_WORDS}|adult|sex|sexy|ads|adserver|slots|warez)(?![a-z])"


def host_of(url: Column) -> Column:
    """The host with A-Z in lower case; empty if the URL is null or has no ``://``."""
    raw = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(raw, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What lies between the host and ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> tuple[Column, Column]:
    """The longest rule that fits, written as host and path, and its verdict; else nulls."""
    rule = verdict = F.lit(None).cast("string")
    for decision, at, below in sorted(rules, key=lambda r: (len(r[1]) + len(r[2]), len(r[1]))):
        fits = ((host == at) | host.endswith("." + at)) & path.startswith(below)
        rule, verdict = F.when(fits, at + below).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def domain_levels(host: Column) -> dict[str, Column]:
    """A host's suffix and registered domain, and the host itself."""
    last_two = F.substring_index(host, ".", -2)
    two = last_two.isin(*TWO_LABEL_SUFFIXES)
    return {
        "suffix": F.when(two, last_two).otherwise(F.substring_index(host, ".", -1)),
        "domain": F.when(two, F.substring_index(host, ".", -3)).otherwise(last_two),
        "host": host,
    }


def page_outcomes(
    pages: DataFrame, url_col: str = "url", html_col: str = "html", most_signs: float = 0.004, most_words: float = 0.004
) -> DataFrame:
    """``host`` and ``bad`` of every page.

    A page is bad if host or path hold an unwanted word, if its visible text has more than
    ``most_signs`` runs of signs per character, or if it has more than ``most_words``
    unwanted words per character and at least three.  A null or empty page whose URL says
    nothing has no outcome."""
    url = F.col(url_col)
    named = F.concat(host_of(url), F.lower(path_of(url))).rlike(UNWANTED_IN_URL)
    seen = F.regexp_replace(html_col, r"(?is)<(script|style)\b.*?</\1>|<[^>]*>", " ")
    signs = F.regexp_count(seen, F.lit(r"[#$%&*|~^]{3,}|\x20\|\x20"))
    words = F.regexp_count(F.lower(seen), F.lit(rf"\b(?:{UNWANTED_WORDS})\b"))
    littered = (signs > most_signs * F.length(seen)) | ((words >= 3) & (words > most_words * F.length(seen)))
    return pages.select(host_of(url).alias("host"), F.when(named, True).when(F.length(html_col) > 0, littered).alias("bad"))


def host_reputation(outcomes: DataFrame, z: float = 1.64) -> DataFrame:
    """Posterior share of bad pages of every host, from rows of ``host`` and ``bad``.

    Returns ``host``, ``pages``, ``bad_share``, ``least_share``, which the true share
    exceeds with the confidence that ``z`` standard deviations give, and ``overall_share``,
    that of all pages.  Rows whose outcome
    is null count as unlabelled; a null host counts as empty.  How strongly a level draws
    on the one above follows from how far its shares spread (method of moments).
    """
    host = F.coalesce(F.col("host"), F.lit(""))
    hosts = outcomes.groupBy(host.alias("host")).agg(
        F.count("bad").alias("pages"), F.coalesce(F.sum(F.col("bad").cast("long")), F.lit(0)).alias("bad")
    )
    levels = domain_levels(F.col("host"))
    # every level reads these counts again, but the pages are judged once
    hosts = stored(hosts.withColumns({"suffix": levels["suffix"], "domain": levels["domain"]}), "host-outcomes")
    total = hosts.agg(F.sum("pages").alias("pages"), F.sum("bad").alias("bad")).first()
    overall = ((total["bad"] or 0) + 0.5) / ((total["pages"] or 0) + 1.0)

    above = None
    for level in LEVELS:
        keys = list(LEVELS[: LEVELS.index(level) + 1])
        counts = hosts.groupBy(*keys).agg(F.sum("pages").alias("pages"), F.sum("bad").alias("bad"))
        if above is None:
            counts = counts.withColumn("prior", F.lit(overall))
        else:
            counts = counts.join(above, keys[:-1])
        spread = counts.where("pages > 1").agg(
            F.avg(F.pow(F.col("bad") / F.col("pages") - F.col("prior"), 2)).alias("seen"),
            F.avg(F.col("prior") * (1 - F.col("prior"))).alias("most"),
            F.avg(F.col("prior") * (1 - F.col("prior")) / F.col("pages")).alias("chance"),
        ).first()
        between = max((spread["seen"] or 0.0) - (spread["chance"] or 0.0), 1e-4)
        strength = min(max((spread["most"] or 0.25) / between - 1, 1.0), 1000.0)
        good, bad = (1 - F.col("prior")) * strength + F.col("pages") - F.col("bad"), F.col("prior") * strength + F.col("bad")
        counts = counts.withColumn("share", bad / (good + bad)).withColumn("weight", good + bad)
        above = counts.select(*keys, F.col("share").alias("prior"))
    deviation = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("weight") + 1))
    least = F.greatest(F.lit(0.0), F.col("share") - z * deviation)
    return counts.select("host", "pages", F.col("share").alias("bad_share"), least.alias("least_share"), F.lit(overall).alias("overall_share"))


def judge_urls(
    pages: DataFrame,
    reputation: DataFrame,
    rules: Sequence[Rule] = (),
    id_col: str = "page_id",
    url_col: str = "url",
    most_odds: float = 2.0,
) -> DataFrame:
    """Allow or block every URL: the id, ``host``, ``path``, ``rule``, ``verdict``, ``bad_share``.

    Without a fitting rule, a URL is blocked if the odds of a bad page on its host surely
    exceed ``most_odds`` times those of all pages: a large host that is only a little
    worse than the average stays.  Hosts without reputation are allowed.  A null or malformed URL
    has an empty host and path, and is judged like any other host.  One row per input row;
    other columns of ``pages`` are ignored, whatever their names.
    """
    url = F.col(url_col)
    df = pages.select(F.col(id_col).alias("id"), host_of(url).alias("host"), path_of(url).alias("path"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    known = reputation.select("host", "bad_share", "least_share", "overall_share")
    least, overall = F.col("least_share"), F.col("overall_share")
    judged = F.when(least * (1 - overall) > most_odds * overall * (1 - least), "block").otherwise("allow")
    return df.join(known, "host", "left").select(
        F.col("id").alias(id_col), "host", "path", rule.alias("rule"), F.coalesce(verdict, judged).alias("verdict"), "bad_share"
    )
