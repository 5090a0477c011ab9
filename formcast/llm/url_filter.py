"""URL rules at the scale of a crawl: a blocked Bloom filter ahead of an exact join.

A rule names a host and the beginning of a path, and fits that host and its
subdomains. A URL is therefore looked up under every parent of its host and
every beginning of its path that is as long as some rule's. Nearly all of these
keys are listed nowhere. A Bloom filter, in which all bits of a key lie in one
64-bit block, discards them where the URL is read; the few that pass are joined
with the rules, which removes the false positives. Listed URLs take the same way
in a canonical form, for pages that no rule fits.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BLOCKS = 1 << 20
BITS = 6
TRACKING = r"^(utm_[^=]*|gclid|dclid|fbclid|msclkid|yclid|igshid|mc_cid|mc_eid)(=|$)"


def bloom_blocks(keys: DataFrame, most: int = MAX_BLOCKS) -> np.ndarray:
    """Build the filter from a column ``key`` of 64-bit hashes.

    Spark sets the bits; the driver receives at most ``most`` blocks (8 MB). A
    longer list than they suit makes more keys pass, never fewer.
    """
    count = keys.count()
    size = min(most, 1 << max(6, (count // 4).bit_length()))
    mask = F.expr(" | ".join(f"shiftleft(1L, cast(shiftrightunsigned(key, {20 + 6 * i}) & 63L AS int))" for i in range(BITS)))
    found = keys.groupBy(F.pmod("key", F.lit(size)).alias("block")).agg(F.bit_or(mask).alias("mask")).collect()
    blocks = np.zeros(size, np.int64)
    for block, mask in found:
        blocks[block] = mask
    return blocks


def may_contain(blocks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which 64-bit hashes may be in the filter; false only for those that are not."""
    mask = np.zeros(len(keys), np.int64)
    for i in range(BITS):
        mask |= np.int64(1) << ((keys.view(np.uint64) >> np.uint64(20 + 6 * i)) & np.uint64(63)).astype(np.int64)
    return blocks[keys % len(blocks)] & mask == mask


def host_and_path(url: str) -> tuple[F.Column, F.Column]:
    """Lower-cased (A-Z) host and path of a URL column; both empty for null or without "://"."""
    rest = F.when(F.instr(url, "://") > 0, F.expr(f"substr(`{url}`, instr(`{url}`, '://') + 3)")).otherwise("")
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def canonical_url(url: str) -> F.Column:
    """Host, path and query of a URL column, without what doesn't change the page; null without a host.

    Scheme, fragment, tracking parameters and slashes at the end of the path go.
    """
    host, path = host_and_path(url)
    query = F.split(F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1), "&")
    query = F.array_join(F.filter(query, lambda p: (p != "") & ~p.rlike(TRACKING)), "&")
    whole = F.concat(host, F.regexp_replace(path, "/+$", ""), F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))
    return F.when(host != "", whole)


def judge_urls(pages: DataFrame, rules: DataFrame, addresses: DataFrame | None = None) -> DataFrame:
    """Judge each page's ``url`` by the longest rule that fits it, or else by a list of URLs.

    ``rules`` has ``host`` (lower case), ``path`` (what a URL's path must begin
    with) and ``verdict``; ``addresses``, if given, has ``url`` and ``verdict``,
    and fits pages with the same ``canonical_url``, which is then their rule. Returns every page with all its columns and ``host``,
    ``path``, ``rule`` (host and path of the rule, or null) and ``verdict``; a
    URL that neither lists is allowed, as are null ones. Columns of these names in
    ``pages`` are replaced. Rules with a null part are ignored; of equal rules
    with several verdicts, the least verdict holds (allow before block).
    """
    host, path = host_and_path("url")
    rules = rules.dropna(subset=["host", "path", "verdict"]).groupBy("host", "path").agg(F.min("verdict").alias("verdict"))
    rules = rules.withColumn("key", F.xxhash64("host", "path"))
    lengths = [r[0] for r in rules.select(F.length("path")).distinct().collect()]
    filtered = rules.select("key")
    if addresses is not None:
        addresses = addresses.select(canonical_url("url").alias("address"), "verdict").dropna()
        addresses = addresses.groupBy("address").agg(F.min("verdict").alias("verdict")).withColumn("key", F.xxhash64("address"))
        filtered = filtered.unionByName(addresses.select("key"))
    blocks = pages.sparkSession.sparkContext.broadcast(bloom_blocks(filtered))

    @F.pandas_udf("boolean")
    def listed(keys: pd.Series) -> pd.Series:
        return pd.Series(may_contain(blocks.value, keys.to_numpy(np.int64)))

    urls = pages.where("url is not null").select("url").distinct().select("url", host.alias("host"), path.alias("path"))
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    begins = F.array(*[F.lit(n) for n in sorted(lengths)]).cast("array<int>")
    begins = F.transform(F.filter(begins, lambda n: n <= F.length("path")), lambda n: F.substring(F.col("path"), F.lit(1), n))
    keys = urls.select("url", "path", F.explode(parents).alias("parent"), begins.alias("begins"))
    keys = keys.select("url", "parent", F.explode("begins").alias("begin")).withColumn("key", F.xxhash64("parent", "begin"))
    exact = keys.where(listed("key")).alias("k").join(
        rules.alias("r"), (F.col("k.key") == F.col("r.key")) & (F.col("parent") == F.col("host")) & (F.col("begin") == F.col("path"))
    )
    rule = F.concat("parent", "begin")
    best = exact.groupBy("url").agg(F.max_by(F.struct(rule.alias("rule"), "verdict"), F.struct(F.length(rule), F.length("parent"))).alias("_best"))
    if addresses is not None:
        known = urls.select("url", canonical_url("url").alias("address")).withColumn("key", F.xxhash64("address")).where(listed("key"))
        known = known.join(addresses, ["key", "address"]).select("url", F.struct(F.col("address").alias("rule"), "verdict").alias("_known"))
        best = best.join(known, "url", "full").select("url", F.coalesce("_best", "_known").alias("_best"))
    kept = [F.col(c) for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    return pages.join(best, "url", "left").select(
        *kept, host.alias("host"), path.alias("path"), F.col("_best.rule").alias("rule"), F.coalesce("_best.verdict", F.lit("allow")).alias("verdict")
    )
