"""Secret scan: candidate strings judged by a random forest.

Long unbroken strings are candidates, and so are strings of any length and any
characters but spaces that are assigned to a credential's name or stand as the
password of a URL. Most are harmless: words, paths, numbers.
A random forest removes these false positives by the string's length, its
character transitions, how much of it words cover, and whether a path or telling
words stand beside it. It is trained from labelled findings: reviewed ones, or the
collection's clear cases together with invented examples.

Everything runs as DataFrame operations and Spark's own random forest.
"""

from __future__ import annotations

import json

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripledger.llm.secret_examples import harmless_texts, made_findings
from tripledger.sources.storage import staged

CONTEXT_CHARS = 60
DICTIONARY_WORDS = 100
# The forest learns from the findings of so many texts at most, chosen by hash, and from so many findings of each label.
TRAINING_TEXTS = 100_000
FINDINGS_PER_CLASS = 4000
MASK = "<secret>"
# Stands around candidates while a text is in pieces.
_MARK = "\ue000"

# Words that announce a credential.
CREDENTIAL_WORDS = r"(?i)(token|secret|passw|pwd|api.?key|access.?key|auth(?!ors?\b)|credential)"
# Words that announce a checksum or revision, which look as random as secrets.
CHECKSUM_WORDS = r"(?i)\b(sha-?\d*|md5|commit|checksum|digest|revision|hash)\b"
# A run of letters that can be read: in one case, with a vowel and without long clusters of consonants.
READABLE = r"(?![A-Za-z]?[a-z]*?[b-df-hj-np-tv-xz]{5})(?=[A-Z]?[a-z]*?[aeiouy])[A-Z]?[a-z]{2,}+|(?<![A-Za-z])(?=[A-Z]*?[AEIOUY])[A-Z]{3,}+(?![a-z])"
# What stands between a credential's name and its value.
_GIVES = r"(?:[=:]>?=?|\sis)\s{0,8}(?:(?i:bearer|basic)\s)?[\"'`]?"
_NAMED = rf"(?<=[\s=:>\"'`])(?<={_GIVES})(?<=(?i:token|secret|passw|passphrase|pwd|api.?key|access.?key|auth(?!ors?\b)|credential)[\w\-]{{0,12}}[\"'`\]]{{0,2}}\s{{0,8}}{_GIVES})(?!(?i:bearer|basic)\s)"
# A value ends at its closing quote, or else at white space, less the marks that close a list, a call or a URL parameter.
_VALUE = r"""(?:(?<=")[^\s"]{4,}(?=")|(?<=')[^\s']{4,}(?=')|(?<=`)[^\s`]{4,}(?=`)|[^\s"'`=:>]\S{3,}?(?=["'`,;)\]}]*(?:\s|$)|&\w+=))"""
_URL_PASSWORD = r"(?<=:)(?<=://[^\s/:@?#]{0,64}:)[^\s/?#\"'<>]+(?=@)"
_LONG = r"(?<![A-Za-z0-9+/_\-])[A-Za-z0-9+/_\-]{16,}+={0,2}"
CANDIDATE = f"{_URL_PASSWORD}|{_NAMED}{_VALUE}|{_LONG}"
# Shorter secrets are masked only where they stand as whole strings.
LONG_CHARS = 16
# An assignment right before the string.
ASSIGNED = r"[=:]\s*[\"'`]?$"
# Prefixes of credentials that providers issue in a fixed format.
ISSUED = r"^(AKIA[0-9A-Z]{16}|ASIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[0-9A-Za-z-]{10,}|AIza[0-9A-Za-z_-]{35})$"

# An identifier as records and requests carry it.
UUID = r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$"
# A URL or embedded data that the string continues.
IN_URL = r"(://|www\.)[^\s\"'<>]*$"
IN_DATA = r"(?i)(base64,|data:[\w/+;=-]*,)$"
FILE_ENDING = r"^\.[A-Za-z][A-Za-z0-9]{1,4}\b"

FEATURES = [
    "length", "transitions", "digits", "capitals", "coverage", "readable", "in_path", "credential_word", "checksum_word", "assigned", "quoted",
    "uuid", "in_url", "in_data", "file_ending",
]


def _in_pieces(text: Column) -> Column:
    """The text cut around its candidates, which are every second piece."""
    # Texts that hold the mark themselves are searched twice instead.
    found, around = F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)), F.split(text, CANDIDATE)
    woven = F.flatten(F.zip_with(around, found, lambda a, f: F.array(a, f)))
    return F.when(text.contains(_MARK), F.slice(woven, 1, F.size(woven) - 1)).otherwise(F.split(F.regexp_replace(text, CANDIDATE, f"{_MARK}$0{_MARK}"), _MARK))


def _described(pieces: Column, known_words: list[str]) -> Column:
    """An array with each candidate and what its features are worked out from."""
    # The text before a candidate reaches over the candidate in front of it.
    last = lambda part: F.coalesce(F.right(part, F.lit(CONTEXT_CHARS)), F.lit(""))
    before = lambda i: last(F.concat(last(F.get(pieces, i - 3)), last(F.get(pieces, i - 2)), last(pieces[i - 1])))
    words = "|".join(sorted(known_words, key=lambda w: (-len(w), w)))
    places = F.when(F.size(pieces) > 1, F.sequence(F.lit(1), F.size(pieces) - 1, F.lit(2))).otherwise(F.array().cast("array<int>"))
    cut = F.transform(places, lambda i: F.struct(pieces[i].alias("candidate"), before(i).alias("before"), F.left(F.get(pieces, i + 1), F.lit(CONTEXT_CHARS)).alias("after")))
    return F.transform(cut, lambda f: F.struct(
        f["candidate"].alias("candidate"), f["before"].alias("before"), f["after"].alias("after"),
        F.char_length(f["candidate"]).alias("size"), _classes(f["candidate"]).alias("kinds"),
        (F.regexp_replace(F.lower(f["candidate"]), words, "") if words else f["candidate"]).alias("uncovered"),
    ))


def findings(docs: DataFrame, known_words: list[str], text: str = "text", column: str = "__found") -> DataFrame:
    """``docs`` with an array of the candidates of each whole text and their FEATURES.

    Unfold the array with an ``_outer`` function: for the others Spark first
    filters out empty arrays, and works the text's pieces out anew for each candidate.
    """
    pieces = docs.withColumn("__pieces", _in_pieces(F.coalesce(F.col(text), F.lit(""))))
    described = pieces.withColumn(column, _described(F.col("__pieces"), known_words))
    return described.withColumn(column, F.transform(column, _with_features))


def dictionary(docs: DataFrame, text: str = "text", words: int = DICTIONARY_WORDS) -> list[str]:
    """The most frequent words of three to six letters over all texts."""
    found = docs.select(F.explode(F.regexp_extract_all(F.lower(text), F.lit(r"(?<![a-z])[a-z]{3,6}+(?![a-z])"), F.lit(0))).alias("word"))
    return [r.word for r in found.groupBy("word").count().orderBy(F.desc("count"), "word").limit(words).collect()]


def _classes(c: Column) -> Column:
    """The string with every character replaced by its class."""
    return F.regexp_replace(F.regexp_replace(F.regexp_replace(F.regexp_replace(c, "[^A-Za-z0-9]", "-"), "[a-z]", "a"), "[A-Z]", "B"), "[0-9]", "0")


def _with_features(f: Column) -> Column:
    """The candidate with the numbers the forest judges by."""
    c, before, after, size, kinds = (f[name] for name in ("candidate", "before", "after", "size", "kinds"))
    values = {
        "length": size,
        "transitions": (F.char_length(F.regexp_replace(kinds, r"(.)\1+", "$1")) - 1) / size,
        "digits": F.char_length(F.regexp_replace(kinds, "[^0]", "")) / size,
        "capitals": F.char_length(F.regexp_replace(kinds, "[^B]", "")) / size,
        "coverage": 1 - F.char_length(f["uncovered"]) / size,
        "readable": 1 - F.char_length(F.regexp_replace(c, READABLE, "")) / size,
        "in_path": c.contains("/") | before.rlike(r"[/\\.~]$") | after.rlike(r"^[/\\.]\w"),
        "credential_word": before.rlike(CREDENTIAL_WORDS) | (before.rlike(r"://[^\s/:@]*:$") & after.startswith("@")),
        "checksum_word": before.rlike(CHECKSUM_WORDS),
        "assigned": before.rlike(ASSIGNED),
        "quoted": before.rlike("[\"'`]$") & after.rlike("^[\"'`]"),
        "uuid": c.rlike(UUID),
        "in_url": before.rlike(IN_URL) & ~after.startswith("@"),
        "in_data": before.rlike(IN_DATA),
        "file_ending": after.rlike(FILE_ENDING),
    }
    return F.struct(c.alias("candidate"), *(F.coalesce(values[name].cast("double"), F.lit(0.0)).alias(name) for name in FEATURES))


def clear_findings(found: DataFrame) -> DataFrame:
    """The findings that are clear without review, with a ``label``.

    A string in a provider's format, or an unreadable mix of digits and letters
    assigned to a credential's name, is a secret (1). Plain words, readable paths
    and placeholders are not, nor are numbers that no such name announces (0).
    All others are left out: they can be either.
    """
    c, announced = F.col("candidate"), F.col("credential_word") == 1
    random = (F.col("digits") > 0) & (F.col("digits") < 1) & (F.col("readable") < 0.3) & (F.col("coverage") < 0.5)
    secret = c.rlike(ISSUED) | (announced & (F.col("assigned") == 1) & random & (F.col("length") >= 16))
    words = c.rlike("^([A-Z]?[a-z]+|[A-Z]+)$") & ~announced
    harmless = words | ((F.col("readable") >= 0.7) & c.rlike("[-_/]")) | (~c.rlike("[A-Za-z]") & ~announced)
    return found.withColumn("label", F.when(secret, 1.0).when(harmless, 0.0)).where("label is not null")


def made_examples(spark: SparkSession, known_words: list[str]) -> DataFrame:
    """Invented findings with their features and ``label``."""
    texts = [{"text": f["before"] + _MARK + f["candidate"] + _MARK + f["after"], "label": f["label"]} for f in made_findings()]
    rows = lambda made: spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(made)), "array<struct<text string, label double>>")))
    one = rows(texts).withColumn("__found", F.transform(_described(F.split("text", _MARK), known_words), _with_features))
    harmless = findings(rows([{"text": t, "label": 0} for t in harmless_texts()]), known_words)
    return one.union(harmless.select("text", "label", "__found")).select("label", F.inline_outer("__found")).where("candidate is not null")


def train_forest(labelled: DataFrame, examples: DataFrame, per_class: int = FINDINGS_PER_CLASS) -> RandomForestClassificationModel:
    """Fit the forest on the examples and at most ``per_class`` findings of each label, chosen by hash.

    Both labels weigh the same, however many findings they have.
    """
    rank = F.row_number().over(Window.partitionBy("label").orderBy(F.xxhash64(*FEATURES, "candidate")))
    chosen = labelled.select("label", *FEATURES, rank.alias("rank")).where(F.col("rank") <= per_class).drop("rank")
    chosen = staged(chosen.union(examples.select("label", *FEATURES)))
    sizes = {r.label: r["count"] for r in chosen.groupBy("label").count().collect()}
    weight = F.when(F.col("label") == 1, sizes[0.0] / sizes[1.0]).otherwise(1.0)
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(labelCol="label", weightCol="weight", numTrees=20, maxDepth=6, seed=1)
    return Pipeline(stages=[assembler, forest]).fit(chosen.withColumn("weight", weight)).stages[-1]


def forest_score(forest: RandomForestClassificationModel, features: Column) -> Column:
    """The forest's probability of label 1, as an expression over an array of features.

    The nodes of all trees become constant arrays, through which the expression
    goes down from each root. A leaf leads to itself.
    """
    nodes: list[tuple[int, float, int, int, float]] = []

    def add(node) -> int:
        place = len(nodes)
        nodes.append(())
        if node.subtreeDepth():
            split = node.split()
            nodes[place] = (split.featureIndex(), split.threshold(), add(node.leftChild()), add(node.rightChild()), 0.0)
        else:
            weights = list(node.impurityStats().stats())
            nodes[place] = (0, 0.0, place, place, weights[1] / sum(weights))
        return place

    constant = lambda values, kind: F.from_json(F.lit(json.dumps(list(values))), f"array<{kind}>")
    roots = constant([add(tree._java_obj.rootNode()) for tree in forest.trees], "int")
    feature, threshold, left, right, vote = (constant(v, kind) for v, kind in zip(zip(*nodes), ("int", "double", "int", "int", "double")))
    depth = max(tree.depth for tree in forest.trees)
    down = lambda n, _: F.when(F.get(features, F.get(feature, n)) <= F.get(threshold, n), F.get(left, n)).otherwise(F.get(right, n))
    leaf = lambda root: F.aggregate(F.sequence(F.lit(1), F.lit(depth)), root, down) if depth else root
    return F.aggregate(roots, F.lit(0.0), lambda total, root: total + F.get(vote, leaf(root))) / len(forest.trees)


def _few_texts(docs: DataFrame, text: str) -> DataFrame:
    """About TRAINING_TEXTS of the texts, by hash; all if there are fewer."""
    share = min(1.0, TRAINING_TEXTS / max(1, docs.count()))
    return docs if share == 1 else docs.where(F.pmod(F.xxhash64(text), F.lit(1_000_000)) < int(share * 1_000_000))


def judged_findings(docs: DataFrame, text: str = "text", key: str | None = None, labelled: DataFrame | None = None) -> DataFrame:
    """``docs`` with an array column ``__found`` of (candidate, score) for each text.

    The forest learns from ``labelled``, reviewed findings (key, position,
    label), or else from the ``clear_findings`` of a bounded choice of texts.
    """
    words = dictionary(docs, text)
    if labelled is None:
        known = clear_findings(findings(_few_texts(docs.select(text), text), words, text).select(F.inline_outer("__found")))
    else:
        reviewed = docs.join(labelled.select(key).distinct(), key, "left_semi")
        each = findings(reviewed.select(key, text), words, text).select(key, F.posexplode_outer("__found").alias("position", "f")).select(key, "position", "f.*")
        known = each.join(labelled.select(key, "position", F.col("label").cast("double").alias("label")), [key, "position"])
    forest = train_forest(known, made_examples(docs.sparkSession, words))
    as_array = lambda f: F.struct(f["candidate"].alias("candidate"), F.array(*(f[name] for name in FEATURES)).alias("features"))
    score = lambda f: F.struct(f["candidate"].alias("candidate"), forest_score(forest, f["features"]).alias("score"))
    return findings(docs, words, text).withColumn("__found", F.transform(F.transform("__found", as_array), score))


def scan_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", labelled: DataFrame | None = None) -> DataFrame:
    """(key, position, candidate, score, is_secret) for every candidate string.

    ``position`` counts the candidates of a text from 0. ``labelled`` holds
    reviewed findings (key, position, label); without it the forest learns from
    ``clear_findings``. Null and empty texts have no candidates. Rows that repeat
    a key are scanned each.
    """
    found = judged_findings(docs.select(key, text), text, key, labelled).select(key, F.posexplode_outer("__found").alias("position", "f")).where("f is not null")
    return found.select(key, "position", "f.candidate", "f.score", (F.col("f.score") >= 0.5).alias("is_secret"))


def _mask_elsewhere(text: Column, secret: Column) -> Column:
    """The text without other mentions of the secret; a short one may also be part of a word, which stays."""
    quoted = F.concat(F.lit(r"(?<![A-Za-z0-9])\Q"), F.replace(secret, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E(?![A-Za-z0-9])"))
    return F.when(F.char_length(secret) >= LONG_CHARS, F.replace(text, secret, F.lit(MASK))).otherwise(F.regexp_replace(text, quoted, F.lit(MASK)))


def mask_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every confirmed secret replaced by MASK; all rows and columns stay.

    Each text is judged and rebuilt from its pieces within its row, so ids play
    no part. A secret is also masked where the same text mentions it again in a
    place that says nothing about it. Null texts stay null.
    """
    names = docs.columns
    rows = judged_findings(docs, text)
    is_secret = lambda f: f["score"] >= 0.5
    rows = rows.withColumn("__secrets", F.array_distinct(F.transform(F.filter("__found", is_secret), lambda f: f["candidate"])))
    # Arrays are walked side by side: an expression used inside a function over an array may be worked out for every element.
    around = F.filter("__pieces", lambda p, i: i % 2 == 0)
    shown = F.transform("__found", lambda f: F.when(is_secret(f), F.lit(MASK)).otherwise(f["candidate"]))
    rebuilt = F.array_join(F.flatten(F.zip_with(around, shown, lambda a, s: F.array(a, F.coalesce(s, F.lit(""))))), "")
    rows = rows.withColumn("__rebuilt", F.when(F.size("__secrets") > 0, rebuilt))
    # A secret that is mentioned again leaves its first run of letters and digits in the rebuilt text.
    run = lambda s: F.regexp_extract(s, "[A-Za-z0-9]+", 0)
    again = F.array_intersect(F.array_append(F.regexp_extract_all("__rebuilt", F.lit("[A-Za-z0-9]+"), F.lit(0)), F.lit("")), F.transform("__secrets", run))
    rows = rows.withColumn("__again", F.when(F.size("__secrets") > 0, again))
    left = F.filter("__secrets", lambda s: F.array_contains("__again", run(s)))
    # Longest first: a secret can be part of another.
    ordered = F.reverse(F.array_sort(F.transform(left, lambda s: F.struct(F.char_length(s).alias("size"), s.alias("secret")))))
    masked = F.when(F.size("__secrets") == 0, F.col(text)).when(F.size("__again") == 0, F.col("__rebuilt"))
    masked = masked.otherwise(F.aggregate(ordered, F.col("__rebuilt"), lambda t, s: _mask_elsewhere(t, s["secret"])))
    return rows.select(*(masked.alias(c) if c == text else F.col(c) for c in names))
