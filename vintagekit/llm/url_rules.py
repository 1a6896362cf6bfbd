"""Allow and block rules for URLs, matched by hashed host and path expressions.

A rule names a host, which also covers its subdomains, and the start of a path. Every URL is
expanded into all pairs of a host suffix and a leading folder of its path; rules are found by an
equality join on the first bytes of the pair's hash, confirmed by the whole hash and by what the
rule says beyond the folder. The longest rule that fits decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintagekit.runtime import cut_lineage

PREFIX_DIGITS = 8        # hex digits of a hash that the join compares


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z as a-z."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_suffixes(host: Column, most: int) -> Column:
    """The host's last labels, up to ``most`` of them: itself and its parent domains, as far as rules go."""
    labels = F.split(host, r"\.", -1)
    return F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(most))),
                       lambda i: F.array_join(F.slice(labels, F.size(labels) - i + 1, i), "."))


def path_folders(path: Column, most: int) -> Column:
    """Every start of the path that ends in ``/``, up to ``most`` folders deep, and the empty one."""
    parts = F.split(path, "/", most + 1)
    return F.transform(F.sequence(F.lit(0), F.size(parts) - 1), lambda i: F.when(i == 0, "").otherwise(
        F.concat(F.array_join(F.slice(parts, 1, i), "/"), F.lit("/"))))


def expression_hash(host: Column, folder: Column) -> Column:
    return F.sha2(F.concat(host, F.lit(" "), folder), 256)


def judge_urls(urls: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule`` and ``verdict``, columns of these names replaced.

    ``rules`` has ``host``, ``path`` and ``verdict``. Of the rules that fit, the longest host and
    path together wins; of equally long ones the longest host, then the smallest verdict. URLs that
    no rule fits have no rule and the ``default`` verdict, as have NULL URLs and those without
    ``://``, whose host and path are empty. Rules with a NULL part are ignored.

    URLs are expanded only as far as the longest host and the deepest folder of any rule, so a long path
    costs no more than a short one.
    """
    folder = F.regexp_extract("path", r"(?s)^(.*/)?", 1)
    known = rules.dropna().select(F.concat("host", "path").alias("rule"), F.length("host").alias("host_length"),
                                  F.col("path").alias("rule_path"), F.col("verdict").alias("rule_verdict"),
                                  expression_hash(F.col("host"), folder).alias("rule_hash"))
    known = known.withColumn("rule_prefix", F.substring("rule_hash", 1, PREFIX_DIGITS))
    count = lambda c, mark: F.coalesce(F.max(F.size(F.split(c, mark, -1))), F.lit(1))
    labels, parts = rules.dropna().agg(count("host", r"\."), count("path", "/")).first()
    url = F.col("_url")
    seen = (urls.select(F.col(url_col).alias("_url")).where(F.contains(url, F.lit("://"))).distinct()
            .select("_url", url_host(url).alias("_host"), url_path(url).alias("_path")))
    spread = (seen.select("_url", "_path", F.explode(host_suffixes(F.col("_host"), labels)).alias("suffix"))
              .select("_url", "_path", "suffix", F.explode(path_folders(F.col("_path"), parts - 1)).alias("folder"))
              .select("_url", "_path", expression_hash(F.col("suffix"), F.col("folder")).alias("hash")))
    fits = (F.substring("hash", 1, PREFIX_DIGITS) == F.col("rule_prefix"))
    confirmed = (F.col("hash") == F.col("rule_hash")) & F.startswith(F.col("_path"), F.col("rule_path"))
    order = F.struct(-F.length("rule"), -F.col("host_length"), "rule_verdict", "rule")
    best = (spread.join(known, fits).where(confirmed).groupBy("_url").agg(F.min(order).alias("_best")))
    best = cut_lineage(best.select("_url", F.col("_best.rule").alias("_rule"), F.col("_best.rule_verdict").alias("_verdict")), "url-verdicts")
    own = [F.col(f"row.{c}") for c in urls.columns if c not in ("host", "path", "rule", "verdict")]
    judged = urls.select(F.struct("*").alias("row"), F.col(url_col).alias("url")).join(best, F.col("url") == F.col("_url"), "left")
    return judged.select(*own, url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
                         F.col("_rule").alias("rule"), F.coalesce("_verdict", F.lit(default)).alias("verdict"))
