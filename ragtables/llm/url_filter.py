"""Filter URLs by rules, and by two character language models where no rule fits.

One variable-order Markov model is counted from URLs that rules accept, one from those they reject. A
character's probability after a context mixes the context's own counts with those of ever shorter
contexts. The verdict is the mean log-likelihood difference of a URL's characters against a threshold
calibrated on URLs that the models have not counted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ragtables.llm.tables import saved

#: Longest context in characters, weight of the shorter context, and bins to a unit of the score.
ORDER, BACK_OFF, SCORE_BINS = 4, 3.0, 100
A_TO_Z = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
START = "\x02"


@dataclass(frozen=True)
class Rule:
    """Allow or block a host with its subdomains, below a path that starts with ``path``."""

    host: str
    path: str
    allow: bool


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    rest = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, rest, k), F.lit("")) for k in (1, 2))
    return F.translate(host, A_TO_Z, A_TO_Z.lower()), path


def rule_for(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct (rule, allow), or null."""
    found = F.lit(None).cast("struct<rule:string,allow:boolean>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = F.concat(F.lit("."), host).endswith("." + rule.host) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.allow).alias("allow"))).otherwise(found)
    return found


def grams(urls: DataFrame) -> DataFrame:
    """Every character of ``urls`` (id, text and others) with its contexts: (id, place, size, gram).

    ``gram`` is the character after ``size`` characters of context; the text begins with a start mark.
    """
    marked = urls.withColumn("text", F.concat(F.lit(START), "text")).where(F.length("text") > 1)
    places = marked.select("*", F.explode(F.sequence(F.lit(2), F.length("text"))).alias("place"))
    sizes = places.select("*", F.explode(F.sequence(F.lit(0), F.least(F.lit(ORDER), F.col("place") - 1))).alias("size"))
    return sizes.withColumn("gram", F.substring("text", F.col("place") - F.col("size"), F.col("size") + 1)).drop("text")


def train(urls: DataFrame) -> DataFrame:
    """The log-likelihood ratio of accepted to rejected URLs for each gram: (gram, size, ratio).

    ``urls`` has id, text and allow. The table holds the grams seen in either kind.
    """
    counts = saved(grams(urls).groupBy("size", "gram").agg(F.count_if("allow").alias("good"), F.count_if(~F.col("allow")).alias("bad")), "url_grams")
    totals = counts.groupBy("size", F.expr("left(gram, size)").alias("context")).agg(F.sum("good").alias("all_good"), F.sum("bad").alias("all_bad"))
    joined = saved(counts.withColumn("context", F.expr("left(gram, size)")).join(totals, ["size", "context"]), "url_grams")
    letters = joined.where("size = 0").count() + 1
    shorter, levels = None, []
    for size in range(ORDER + 1):
        level = joined.where(F.col("size") == size)
        if shorter is None:
            level = level.withColumns({"back_good": F.lit(1 / letters), "back_bad": F.lit(1 / letters)})
        else:
            level = level.withColumn("suffix", F.substring("gram", 2, ORDER + 1)).join(shorter, "suffix")
        level = level.select("gram", "size", *(((F.col(k) + BACK_OFF * F.col("back_" + k)) / (F.col("all_" + k) + BACK_OFF)).alias("p_" + k) for k in ("good", "bad")))
        levels.append(level := saved(level, "url_model"))
        shorter = level.select(F.col("gram").alias("suffix"), F.col("p_good").alias("back_good"), F.col("p_bad").alias("back_bad"))
    model = levels[0]
    for level in levels[1:]:
        model = model.union(level)
    return saved(model.select("gram", "size", F.log(F.col("p_good") / F.col("p_bad")).alias("ratio")), "url_model")


def score(urls: DataFrame, model: DataFrame) -> DataFrame:
    """The mean log-likelihood ratio of each URL's characters: (id, score), each by its longest known gram.

    URLs without a known character have no row.
    """
    known = grams(urls.select("id", "text")).join(model, ["gram", "size"])
    return (known.groupBy("id", "place").agg(F.max_by("ratio", "size").alias("ratio"))
            .groupBy("id").agg(F.avg("ratio").alias("score")))


def calibrate(scores: DataFrame) -> float:
    """The threshold for ``scores`` (score, allow) with the least sum of both error rates; 0 if a kind is missing."""
    bins = scores.groupBy(F.floor(F.col("score") * SCORE_BINS).alias("bin")).agg(
        F.count_if("allow").alias("good"), F.count_if(~F.col("allow")).alias("bad"))
    everything = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    below = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    wrong = (F.coalesce(F.sum("good").over(below), F.lit(0)) / F.sum("good").over(everything)
             - F.coalesce(F.sum("bad").over(below), F.lit(0)) / F.sum("bad").over(everything))
    best = bins.select("bin", F.try_add(wrong, F.lit(0.0)).alias("wrong")).where("wrong is not null").orderBy("wrong", F.abs("bin"), "bin").first()
    return best["bin"] / SCORE_BINS if best else 0.0


def judged_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row per row of ``pages`` (page_id, url): page_id, host, path, rule, verdict and score.

    The verdict is the rule's, else ``block`` if the models' score is below the threshold, else ``allow``. The
    models learn from four fifths of the distinct URLs with a rule, by hash; the others calibrate them. Null
    URLs and those without ``://`` have an empty host and path; without known characters, or without URLs of
    both kinds to learn from, a URL is allowed. Other columns are not read.
    """
    host, path = host_and_path(F.col("url"))
    parts = saved(pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("found", rule_for(F.col("host"), F.col("path"), rules)), "url_parts")
    text = F.concat("host", "path")
    urls = saved(parts.groupBy(text.alias("text")).agg(F.first("found.allow").alias("allow"))
                 .withColumn("id", F.monotonically_increasing_id()), "urls")
    ruled, held = urls.where("allow is not null"), F.pmod(F.xxhash64("text"), F.lit(5)) == 0
    scored, least = None, 0.0
    if ruled.where(~held).agg(F.count_distinct("allow")).first()[0] == 2:
        model = train(ruled.where(~held))
        least = calibrate(score(ruled.where(held), model).join(ruled.select("id", "allow"), "id"))
        scored = urls.where("allow is null").join(score(urls.where("allow is null"), model), "id").select("text", "score")
    else:
        scored = urls.select("text", F.lit(None).cast("double").alias("score")).limit(0)
    allow = F.coalesce(F.col("found.allow"), F.col("score") >= least, F.lit(True))
    return (parts.withColumn("text", text).join(scored, "text", "left")
            .select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                    F.when(allow, "allow").otherwise("block").alias("verdict"), "score"))
