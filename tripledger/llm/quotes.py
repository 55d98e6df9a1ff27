"""Conversations rebuilt from quoted replies.

A reply quotes what it answers behind ``>`` marks, one per level. Each run of
lines of one level is a passage. Passages and their parts, down to lines and
sentences, are normalised and hashed, and the hashes joined to the messages that
wrote them: the message behind the
shallowest, longest passage is the one answered. Following the answers up gives
the conversation. Messages come out without their quotes.

Only DataFrame functions run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripledger.sources.storage import staged

# Marks a quote level after parsing; it does not occur in messages.
_LEVEL = "\x01"
_RUN = rf"(?m)^({_LEVEL}*+)[^\n]*+(?:\n\1(?!{_LEVEL})[^\n]*+)*+"
# The line that introduces a quote, in four languages.
_INTRODUCTION = r"(?m)^[^\n]{0,200}\b(?:wrote|schrieb|a écrit|escribió) ?:[ \t]*(?:\n|$)"

_SENTENCE_END = r"(?<=[.!?…])\s+|(?<=[。！？])"
# Shorter lines and sentences, such as greetings, tell nothing about the source of a longer quote.
TELLING_CHARS = 12


def passages(text: Column) -> Column:
    """Runs of lines of one quote level, as an array of (level, body)."""
    marked = F.regexp_replace(F.translate(F.coalesce(text, F.lit("")), _LEVEL + "\r", ""), r"(?m)(?:^|\G)[ \t]?>[ \t]?", _LEVEL)
    return F.transform(
        F.regexp_extract_all(F.regexp_replace(marked, _INTRODUCTION, ""), F.lit(_RUN), F.lit(0)),
        lambda run: F.struct(
            F.char_length(F.regexp_extract(run, f"^({_LEVEL}*)", 1)).alias("level"), F.regexp_replace(run, f"(?m)^{_LEVEL}+", "").alias("body")
        ),
    )


def own_text(text: Column) -> Column:
    """The message without quotes, the lines that introduce them, and white space at its ends."""
    own = F.transform(F.filter(passages(text), lambda p: p.level == 0), lambda p: p.body)
    return F.regexp_replace(F.array_join(own, "\n"), r"^\s+|\s+$", "")


def _hashes(body: Column, least_chars: int = 1) -> Column:
    """Hashes of a passage and its parts, with their lengths; case and spacing do not count.

    Parts are paragraphs, and lines and sentences of at least ``least_chars``.
    """
    plain = lambda t: F.btrim(F.regexp_replace(F.lower(t), r"\s+", " "))
    paragraphs = F.transform(F.split(body, r"\n\s*\n"), plain)
    small = F.concat(F.transform(F.split(body, "\n"), plain), F.flatten(F.transform(paragraphs, lambda p: F.split(p, _SENTENCE_END))))
    parts = F.array_distinct(F.concat(F.array(plain(body)), paragraphs, F.filter(small, lambda t: F.char_length(t) >= least_chars)))
    return F.transform(F.filter(parts, lambda t: t != ""), lambda t: F.struct(F.xxhash64(t).alias("hash"), F.char_length(t).alias("size")))


def _with_sources(parts: DataFrame) -> DataFrame:
    """Quoted parts with ``source``, the latest earlier message that wrote the same.

    ``parts`` holds written (level 0) and quoted ones. They are sorted into ranges
    by passage and order, so that a very frequent passage spreads over several;
    what its earlier ranges wrote last is carried into the later ones.
    """
    passage = ["scope", "hash", "size"]
    ranged = staged(parts.repartitionByRange(*passage, "order").withColumn("range", F.spark_partition_id()))
    writer = F.when(F.col("level") == 0, F.col("order"))
    so_far = Window.partitionBy(*passage, "range").orderBy("order", F.desc("level")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*passage).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranged.groupBy(*passage, "range").agg(F.max(writer).alias("last")).withColumn("carried", F.max("last").over(earlier)).drop("last")
    quoted = ranged.withColumn("within", F.max(writer).over(so_far)).where("level > 0")
    found = quoted.join(carried.where("carried is not null"), [*passage, "range"], "left")
    return found.withColumn("source", F.coalesce("within", "carried")).where("source is not null")


def answered_messages(messages: DataFrame, scope: str, order: str, text: str = "text") -> DataFrame:
    """(scope, order, reply_to) for each message that quotes an earlier one of its scope.

    Where several messages wrote a passage, the latest before the quote counts as its source.
    """
    placed = messages.where(F.col(scope).isNotNull() & F.col(order).isNotNull())
    parsed = placed.select(F.col(scope).alias("scope"), F.col(order).alias("order"), passages(F.col(text)).alias("passages"), own_text(F.col(text)).alias("own"))
    written = F.transform(_hashes(F.col("own")), lambda h: F.struct(F.lit(0).alias("level"), h.hash.alias("hash"), h.size.alias("size")))
    quoted = F.transform(
        F.filter("passages", lambda p: p.level > 0),
        lambda p: F.transform(_hashes(p.body, TELLING_CHARS), lambda h: F.struct(p.level.alias("level"), h.hash.alias("hash"), h.size.alias("size"))),
    )
    parts = staged(parsed.select("scope", "order", F.inline(F.concat(written, F.flatten(quoted)))))
    nearest = F.min_by("source", F.struct("level", -F.col("size"), -F.col("source")))
    return _with_sources(parts).groupBy("scope", "order").agg(nearest.alias("reply_to"))


def _follow(links: DataFrame) -> DataFrame:
    """Links with the first message of each chain and the steps to it, doubling the reach each round."""
    state = staged(links.select("scope", "order", "reply_to", F.col("reply_to").alias("root"), F.lit(1).alias("depth")))
    while True:
        further = state.select("scope", F.col("order").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"))
        state = staged(
            state.join(further, ["scope", "root"], "left").select(
                "scope", "order", "reply_to", F.coalesce("next", "root").alias("root"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("next").isNotNull().alias("moved")
            )
        )
        if state.where("moved").isEmpty():
            return state.drop("moved")


def build_conversations(messages: DataFrame, scope: str = "mailbox", order: str = "position", text: str = "text") -> DataFrame:
    """``messages`` without quotes, linked to what they answer.

    ``scope`` names the mailbox or list in which quotes are looked up and
    ``order`` a message's place in it. Adds ``reply_to`` (the order of the
    message answered, null if none), ``conversation`` (the order of the first
    message) and ``depth``. Sorted by depth and order, each message follows the
    one it answers. A message that quotes nothing known starts a conversation;
    messages with the same scope and order share their links. A null text is
    empty. Columns with the names of results are replaced.
    """
    links = _follow(answered_messages(messages, scope, order, text)).select(
        F.col("scope").alias("__scope"), F.col("order").alias("__order"), F.col("reply_to").alias("__reply_to"), F.col("root").alias("__root"), F.col("depth").alias("__depth")
    )
    others = [c for c in messages.columns if c not in (text, "reply_to", "conversation", "depth")]
    joined = messages.join(links, (F.col(scope) == F.col("__scope")) & (F.col(order) == F.col("__order")), "left")
    return joined.select(
        *others, own_text(F.col(text)).alias(text), F.col("__reply_to").alias("reply_to"),
        F.coalesce("__root", order).alias("conversation"), F.coalesce("__depth", F.lit(0)).alias("depth"),
    )
