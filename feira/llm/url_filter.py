"""Allow or block addresses by a list of rules for hosts and paths.

Each address is looked up under every host suffix and path prefix that a rule could have. A blocked
Bloom filter of the listed rules turns away almost all of these look-ups; an exact join with the list
removes its false positives.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS = 8
BITS_PER_RULE = 16
MAX_BLOCKS = 1 << 20
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Odd numbers, one for each 64-bit word of a block, that pick the word's bit from a hash.
PICKS = (np.random.default_rng(3).integers(0, 1 << 63, WORDS, np.uint64) * np.uint64(2) + np.uint64(1))


def _places(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    own = hashes.view(np.uint64)
    bits = (own[:, None] * PICKS) >> np.uint64(58)
    return (own >> np.uint64(32)).astype(np.int64) % blocks, np.uint64(1) << bits


def bloom_filter(keys: DataFrame) -> np.ndarray:
    """Blocks of 512 bits in which each key sets 8; keys: one column, key. At most 64 MB, whatever the list's size."""
    blocks = min(MAX_BLOCKS, 1 + keys.count() * BITS_PER_RULE // 512)

    def fill(batches):
        for batch in batches:
            block, masks = _places(batch["hash"].to_numpy(), blocks)
            yield pd.DataFrame({"block": block} | {f"w{k}": masks[:, k].view(np.int64) for k in range(WORDS)})

    columns = [f"w{k}" for k in range(WORDS)]
    rows = keys.select(F.xxhash64("key").alias("hash")).mapInPandas(fill, "block long, " + ", ".join(f"{c} long" for c in columns))
    table = np.zeros((blocks, WORDS), np.int64)
    for r in rows.groupBy("block").agg(*(F.bit_or(c) for c in columns)).toLocalIterator():
        table[r[0]] = r[1:]
    return table.view(np.uint64)


def split_url(url: str):
    """Host, with A to Z in lower case, and path of an address column; both empty without '://'."""
    found = F.coalesce(F.regexp_extract(F.col(url), r"(?s)^.*?://([^/?#]*)([^?#]*)", 1), F.lit(""))
    path = F.coalesce(F.regexp_extract(F.col(url), r"(?s)^.*?://([^/?#]*)([^?#]*)", 2), F.lit(""))
    return F.translate(found, UPPER, LOWER), path


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow", into: tuple[str, str, str, str] = ("host", "path", "rule", "verdict")) -> DataFrame:
    """Append host, path, the rule that holds and its verdict to each row.

    rules: columns host, path and verdict. A rule fits its host and all subdomains if the address's
    path starts with the rule's; the longest rule holds, and of equally long ones the first by name.
    Where no rule fits, rule is null and the verdict is the default. A null address, or one without
    '://', has an empty host and path. Columns of pages with a new column's name are replaced.
    """
    listed = rules.groupBy(F.concat("host", "path").alias("key")).agg(F.min("verdict").alias("verdict"))
    lengths = [r[0] for r in rules.select(F.length("path").alias("n")).distinct().orderBy("n").toLocalIterator() if r[0] is not None]
    table = pages.sparkSession.sparkContext.broadcast(bloom_filter(listed.select("key")))

    @F.pandas_udf("boolean")
    def listed_maybe(hashes: pd.Series) -> pd.Series:
        block, masks = _places(hashes.to_numpy(), len(table.value))
        return pd.Series(((table.value[block] & masks) == masks).all(1))

    host, path, rule, verdict = into
    split = pages.withColumns(dict(zip((host, path), split_url(url), strict=True))).drop(*(c for c in (rule, verdict) if c != url))
    own = split.select(F.col(host).alias("h"), F.col(path).alias("p")).distinct()
    labels = F.split("h", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    prefixes = F.transform(F.filter(F.array(*(F.lit(n) for n in lengths)).cast("array<int>"), lambda n: n <= F.length("p")), lambda n: F.substring(F.col("p"), F.lit(1), n))
    tried = own.withColumn("suffix", F.explode(suffixes)).withColumn("prefix", F.explode(prefixes)).select("h", "p", F.concat("suffix", "prefix").alias("key"))
    held = tried.where(listed_maybe(F.xxhash64("key"))).join(listed, "key")
    best = held.groupBy("h", "p").agg(F.min_by(F.struct("key", "verdict"), F.struct(-F.length("key"), "key")).alias("best"))
    joined = split.join(best, (F.col(host) == F.col("h")) & (F.col(path) == F.col("p")), "left")
    return joined.withColumns({rule: F.col("best.key"), verdict: F.coalesce("best.verdict", F.lit(default))}).drop("h", "p", "best")
