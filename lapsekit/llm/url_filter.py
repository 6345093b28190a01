"""Accept or reject URLs by rules and, where none fits, by character language models.

Two Markov models of varying order learn the characters of URLs that the rules accept and
of those that they reject.  The average log-likelihood difference of a URL's characters,
held against a calibrated limit, decides on the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsekit.session import cut_lineage

RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"))
ORDER = 3  # characters of the longest run, the predicted one included
WEIGHT = 4.0  # of the next shorter run's estimate, in observed characters
SYMBOLS = "abcdefghijklmnopqrstuvwxyz0./-_?=&#%:~"  # digits are 0; any other character is ~; ^ opens a URL


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case and the path; both are empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), "(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, "(?s)^([^/?#]*)", 1)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, letters, letters.lower()), F.regexp_extract(rest, "(?s)^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...] = RULES) -> Column:
    """The longest fitting rule as a struct of verdict and rule; null if none fits."""
    def fits(rule: str) -> Column:
        site, slash, start = rule.partition("/")
        return ((host == site) | F.endswith(host, F.lit("." + site))) & F.startswith(path, F.lit(slash + start))

    longest_first = sorted(rules, key=lambda r: (-len(r[1]), r[1]))
    each = [F.when(fits(rule), F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))) for verdict, rule in longest_first]
    return F.coalesce(*each)


def _runs(urls: DataFrame, *keep: str) -> DataFrame:
    """A row for each character of a URL: the run of up to ORDER characters that ends with it."""
    plain = F.regexp_replace(F.regexp_replace(F.lower("url"), "[0-9]", "0"), "[^a-z0./\\-_?=&#%:]", "~")
    plain = F.concat(F.lit("^" * (ORDER - 1)), plain)
    return urls.withColumn("plain", plain).where(F.length("plain") >= ORDER).select(
        *keep, F.explode(F.transform(F.sequence(F.lit(1), F.length("plain") - ORDER + 1), lambda k: F.substring(F.col("plain"), k, F.lit(ORDER)))).alias("run"))


def _model(counts: DataFrame) -> DataFrame:
    """``run, gain``: how much likelier a run's last character is under the model of accepted URLs.

    The estimate for a context is mixed with that for the context without its first
    character, down to equal chances for all characters.
    """
    estimates = {side: F.lit(1 / len(SYMBOLS)) for side in ("allow", "block")}
    runs = counts
    for n in range(1, ORDER + 1):
        last, context = F.substring("run", ORDER - n + 1, n), F.substring("run", ORDER - n + 1, n - 1)
        seen = counts.groupBy(last.alias("last")).agg(*[F.sum(s).alias(f"{s}_{n}") for s in estimates])
        after = counts.groupBy(context.alias("context")).agg(*[F.sum(s).alias(f"{s}_all_{n}") for s in estimates])
        runs = runs.withColumn("last", last).join(seen, "last").drop("last").withColumn("context", context).join(after, "context").drop("context")
        estimates = {s: (F.col(f"{s}_{n}") + WEIGHT * p) / (F.col(f"{s}_all_{n}") + WEIGHT) for s, p in estimates.items()}
    return runs.select("run", (F.log(estimates["allow"]) - F.log(estimates["block"])).alias("gain"))


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` for every page.

    ``score`` is the mean log-likelihood difference per character, above 0 if the URL looks
    accepted; pages with a rule have none.  The limit lies between the two classes' means,
    nearer to the class that varies less.  URLs without characters, and all URLs if the
    rules don't give both classes, are accepted.  Pages that repeat an id are judged on their own URLs.
    """
    host, path = host_and_path(F.col("url"))
    pages = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    pages = pages.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
    pages = pages.select("page_id", "url", "host", "path", "match.rule", "match.verdict")
    # runs of ORDER characters out of fewer than 40: at most 64,000 rows, whatever the input
    every = cut_lineage(_runs(pages.where("url is not null"), "verdict", "url").groupBy("run").agg(
        *[F.count(F.when(F.col("verdict") == s, 1)).alias(s) for s in ("allow", "block")]))
    gains = F.broadcast(_model(every))
    urls = pages.where("url is not null").groupBy("url", "verdict").agg(F.count("*").alias("pages"))
    scores = _runs(urls, "url", "verdict", "pages").join(gains, "run").groupBy("url", "verdict", "pages").agg(F.avg("gain").alias("mean"))
    classes = scores.where("verdict is not null").groupBy("verdict").agg(
        F.sum(F.col("mean") * F.col("pages")).alias("total"), F.sum("pages").alias("n"), F.sum(F.col("mean") ** 2 * F.col("pages")).alias("squares"))
    found = {r.verdict: (r.total / r.n, max(r.squares / r.n - (r.total / r.n) ** 2, 1e-12) ** 0.5) for r in classes.collect()}
    limit = float("-inf")
    if len(found) == 2:
        (good, spread), (bad, other) = found["allow"], found["block"]
        limit = (good * other + bad * spread) / (spread + other)
    open_ = scores.where("verdict is null").select("url", (F.col("mean") - F.lit(limit)).alias("score"))
    joined = pages.join(open_, "url", "left")
    score = F.when(F.col("rule").isNull(), F.col("score"))
    return joined.select("page_id", "host", "path", "rule", F.coalesce("verdict", F.when(score < 0, "block").otherwise("allow")).alias("verdict"), score.alias("score"))
