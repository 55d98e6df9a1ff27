"""URL filters: longest-prefix rules and listed URLs behind a blocked Bloom filter.

Rules such as ``example.org/news/`` and listed URLs are one list of keys. Each
page has a few keys of its own: its canonical URL, and its host's last labels
with its path's first characters, in the shapes that occur among the rules. A
blocked Bloom filter, in which a key sets four bits of one 64-bit word, passes
the keys that may be listed. An exact hash join on those removes the filter's
false positives.

Only DataFrame functions run. The filter has a fixed largest size, whatever
the length of the list; the list itself is joined, never assumed small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_FILTER_WORDS = 1 << 19
KEYS_PER_WORD = 4
# In front of the key of a listed URL, which no host can start with.
LISTED = "="


def url_host(url: Column) -> Column:
    """Between the first ``://`` and the path, query or fragment, A-Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(_after_scheme(url), r"(?s)^([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """From after the host to the query or fragment."""
    return F.regexp_extract(_after_scheme(url), r"(?s)^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.locate("://", F.coalesce(url, F.lit("")))
    return F.when(at > 0, F.substring(url, at + 3, F.char_length(url))).otherwise("")


def canonical_url(url: Column) -> Column:
    """The URL without scheme, ``www.``, default port, closing slash, fragment and tracking parameters; null if it has no host."""
    host = F.regexp_replace(F.regexp_replace(url_host(url), r":(80|443)$", ""), r"^www\.", "")
    path = F.regexp_replace(url_path(url), "/+$", "")
    query = F.regexp_extract(_after_scheme(url), r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike("^(utm_[a-z]+|ref|fbclid|gclid)="))
    tail = F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(F.array_sort(kept), "&"))).otherwise("")
    return F.when(host != "", F.concat(host, path, tail))


def _mask(key: Column) -> Column:
    """The four bits that a key sets in its word."""
    h = F.xxhash64(key, F.lit(1))
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(h, 6 * k).bitwiseAND(F.lit(63)).cast("int")) for k in range(4)]
    return bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2]).bitwiseOR(bits[3])


def bloom_filter(keys: DataFrame, key: str = "key") -> tuple[DataFrame, int]:
    """A one-row DataFrame with the filter's words, and their number."""
    wanted, size = keys.count() // KEYS_PER_WORD, 64
    while size < min(wanted, MAX_FILTER_WORDS):
        size *= 2
    word = F.pmod(F.xxhash64(F.col(key)), F.lit(size))
    filled = keys.groupBy(word.alias("word")).agg(F.bit_or(_mask(F.col(key))).alias("bits"))
    every = keys.sparkSession.range(size).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bits"))
    dense = filled.union(every).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    return dense.agg(F.transform(F.array_sort(F.collect_list(F.struct("word", "bits"))), lambda w: w.bits).alias("words")), size


def judge_urls(pages: DataFrame, rules: DataFrame, listed: DataFrame, url: str = "url") -> DataFrame:
    """``pages`` with host, path, rule and verdict.

    ``rules`` has (rule, verdict) with rules like ``example.org/news/``; a rule
    fits its host and all subdomains if the path starts with the rule's, and
    the longest fitting rule decides. Other pages are blocked if their
    canonical URL is that of a row of ``listed`` (url), else allowed. Null and
    malformed URLs have an empty host and path and are allowed. Columns of
    ``pages`` with the names of results are replaced.
    """
    known = rules.where("rule is not null").groupBy("rule").agg(F.min("verdict").alias("verdict"))
    shape = F.size(F.split(F.substring_index("rule", "/", 1), r"\.")), F.char_length("rule") - F.char_length(F.substring_index("rule", "/", 1))
    shapes = known.select(shape[0].alias("labels"), shape[1].alias("chars")).distinct().collect()
    urls = listed.select(F.concat(F.lit(LISTED), canonical_url(F.col("url"))).alias("key")).where("key is not null").distinct()
    keys = known.select(F.col("rule").alias("__key"), F.col("verdict").alias("__verdict")).union(urls.select("key", F.lit("block")))
    words, size = bloom_filter(keys, "__key")

    others = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    parts = pages.select(*others, url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    own = [
        F.when(F.char_length("path") >= s.chars, F.concat(F.substring_index("host", ".", -s.labels), F.left("path", F.lit(s.chars)))) for s in shapes
    ]
    own.append(F.concat(F.lit(LISTED), canonical_url(F.col(url))))
    words = words.scalar()
    passed = lambda k: F.coalesce(F.get(words, F.pmod(F.xxhash64(k), F.lit(size)).cast("int")).bitwiseAND(_mask(k)) == _mask(k), F.lit(False))
    possible = F.array(*(F.when(passed(k), k) for k in own))
    rows = parts.withColumn("__keys", F.array_distinct(F.array_compact(possible)))

    # Pages that the filter clears need no join.
    clear = rows.where(F.size("__keys") == 0).select(*others, "host", "path", F.lit(None).cast("string").alias("rule"), F.lit("allow").alias("verdict"))
    hits = rows.where(F.size("__keys") > 0).withColumn("__row", F.monotonically_increasing_id())
    hits = hits.select("*", F.explode("__keys").alias("__key")).join(keys, "__key", "left")
    is_rule = F.col("__verdict").isNotNull() & ~F.startswith("__key", F.lit(LISTED))
    best = F.max(F.when(is_rule, F.struct(F.char_length("__key").alias("size"), F.col("__key").alias("rule"), F.col("__verdict").alias("verdict"))))
    is_listed = F.coalesce(F.bool_or(F.col("__verdict").isNotNull() & F.startswith("__key", F.lit(LISTED))), F.lit(False))
    judged = hits.groupBy("__row", *others, "host", "path").agg(best.alias("__best"), is_listed.alias("__listed"))
    verdict = F.coalesce(F.col("__best.verdict"), F.when(F.col("__listed"), "block").otherwise("allow"))
    return judged.select(*others, "host", "path", F.col("__best.rule").alias("rule"), verdict.alias("verdict")).union(clear)
