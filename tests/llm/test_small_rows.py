"""Operators on a few made-up rows: odd values, ties, repeats, empty tables and clashing columns."""

from __future__ import annotations

import itertools
import random
import string
import uuid
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tripledger.llm import quality, secrets, simhash
from tripledger.llm.components import connected_components
from tripledger.llm.fingerprint import fingerprint_text, likeness_of, with_next
from tripledger.llm.jobs import tokenizer_file
from tripledger.llm.language import Classifier, identify_language, language_dictionaries, reject_undetermined
from tripledger.llm.packing import best_fit, cut_lengths, merge_underfull, pack_documents
from tripledger.llm.quotes import build_conversations
from tripledger.llm.sampling import lowest_hashes
from tripledger.llm.toxicity import fit_toxicity, toxicity
from tripledger.llm.urls import judge_urls

SCHEMA = "doc_id long, text string, lang string, score double, key string, `print` long, __n int"
PROSE = "the cat sat on the mat and the dog lay by the door while rain fell on the old roof of the house in the long night " * 3


@pytest.fixture(scope="module")
def odd_docs(spark):
    random.seed(5)
    varied = " ".join("".join(random.choices("etaoinshr", k=random.randint(2, 7))) for _ in range(400))
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, PROSE), (5, PROSE), (5, PROSE), (None, varied), (6, varied * 40), (7, "123 %% 456")]
    return spark.createDataFrame([(i, t, "en", 0.5, "k", 1, 2) for i, t in rows], SCHEMA)


def test_filters_keep_columns_and_take_odd_rows(spark, odd_docs):
    for stage in (quality.reject_low_quality, reject_undetermined, simhash.keep_one_of_each_group, secrets.mask_secrets):
        out = stage(odd_docs)
        assert out.columns == odd_docs.columns
        assert out.count() <= odd_docs.count()
        assert stage(odd_docs.where("false")).count() == 0
    kept = sorted(r.doc_id or 0 for r in simhash.keep_one_of_each_group(odd_docs).collect())
    assert kept == [0, 1, 4, 6, 7]  # texts without words are one group


def test_language_and_toxicity_without_labels(spark, odd_docs):
    none = language_dictionaries(odd_docs.where("false"))
    assert {r[0] for r in odd_docs.select(identify_language(F.col("text"), none).getField("lang_pred")).collect()} == {"und"}
    model = fit_toxicity(odd_docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert all(0 <= r[0] < 0.5 for r in odd_docs.select(toxicity(F.col("text"), model)).collect())


@pytest.mark.parametrize("run_limit", [2, 8, 2048])
def test_near_fingerprints_are_all_found(spark, run_limit, monkeypatch):
    """Crowded and uncrowded keys give the groups that comparing all with all gives."""
    rng = np.random.default_rng(run_limit)
    centres = rng.integers(0, 1 << 63, 6, dtype=np.uint64)
    prints = [0, (1 << 64) - 1]
    for centre in centres:
        for _ in range(25):
            flips = rng.choice(64, rng.integers(0, 5), replace=False)
            prints.append(int(centre) ^ sum(1 << int(b) for b in flips))
    values = np.array(prints, dtype=np.uint64)
    rows = spark.createDataFrame(list(enumerate(values.view(np.int64).tolist())), "doc_id long, text long")
    monkeypatch.setattr(simhash, "simhash", lambda c: c)
    got = {r.key: r.component for r in simhash.near_duplicate_groups(rows, run_limit=run_limit).collect()}
    expected = {}
    for i in range(len(values)):
        if i not in expected:
            expected[i], front = i, [i]
            while front:
                for k in np.flatnonzero(np.bitwise_count(values ^ values[front.pop()]) <= 3).tolist():
                    if k not in expected:
                        expected[k] = i
                        front.append(k)
    assert got == expected


def test_components_of_a_long_chain_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, k) for k in range(200, 260)] + [(3, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {k: 7 for k in [7, *range(200, 260)]}


def test_packing_merges_underfull_sequences(spark):
    assert cut_lengths(4100, 2048) == [4, 2048, 2048] and cut_lengths(2048, 2048) == [2048]
    bins, offsets, free = best_fit(np.array([5, 7, 3, 5]), 10)
    assert sorted(free) == [0, 0] and bins[1] == bins[2] and offsets[2] == 7
    rows = [((task << 33) + b, 300 + 40 * b, True) for task in range(40) for b in range(2)] + [(1, 5, True)]
    pieces = spark.createDataFrame(rows, "bin long, length long, underfull boolean")
    merged = merge_underfull(pieces, 1000, fan_in=3, carry=50).collect()
    fill = {b: sum(n for k, n, _ in rows if k == b) for b in {r[0] for r in rows}}
    assert {r.bin for r in merged} == set(fill)
    sequences = {}
    for r in merged:
        sequences.setdefault(r.sequence, []).append((r["shift"], fill[r.bin]))
    for parts in sequences.values():
        end = 0
        for shift, size in sorted(parts):
            assert shift == end
            end += size
        assert end <= 1000
    assert len(sequences) <= 28


def test_fingerprints(spark):
    assert fingerprint_text(None) == fingerprint_text("") and len(fingerprint_text("a")) == 512
    assert likeness_of(fingerprint_text(PROSE), fingerprint_text(PROSE)) == 1
    assert likeness_of(fingerprint_text("a b c d e f"), fingerprint_text("u v w x y z")) < 0.1
    ids = [9, 3, 5, -4, 12, 10**15]
    rows = spark.createDataFrame([(i, str(i)) for i in ids], "doc_id long, text string").repartition(3)
    got = {r.doc_id: r.next_text for r in with_next(rows, "doc_id", ["text"], rows_per_range=2).collect()}
    order = sorted(ids)
    assert got == {a: str(b) for a, b in zip(order, order[1:] + order[:1])}
    assert with_next(rows.where("false"), "doc_id", ["text"]).count() == 0


def test_urls(spark):
    rules = spark.createDataFrame([("org/", "allow"), ("example.org/es/", "block"), ("com/de/", "block"), ("org/", "allow")], "rule string, verdict string")
    listed = spark.createDataFrame([("ftp://www.Spam.net/a/?utm_source=x#y",), (None,), ("no url",)], "url string")
    cases = {
        "https://a.example.org/es/1?q": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "http://EXAMPLE.org/en": ("example.org", "/en", "org/", "allow"),
        "http://notexample.org": ("notexample.org", "", None, "allow"),
        "http://x.com/de/": ("x.com", "/de/", "com/de/", "block"),
        "http://xcom/de/": ("xcom", "/de/", None, "allow"),
        "https://spam.net/a": ("spam.net", "/a", None, "block"),
        "https://spam.net/b": ("spam.net", "/b", None, "allow"),
        "nothing": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "old") for u in [*cases, None]], "url string, verdict string")
    rows = judge_urls(pages, rules, listed).collect()
    assert len(rows) == len(cases) + 1
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in rows} == cases
    assert judge_urls(pages.where("false"), rules.where("false"), listed.where("false")).count() == 0


def test_conversations_from_quotes(spark):
    mails = [
        ("m", 1, "Shall we meet\non Monday?"),
        ("m", 2, "Tuesday is better.\n\nOn Sunday Ann wrote:\n> Shall we  meet\n> on monday?"),
        ("m", 3, "Fine.\n> Tuesday is better.\n> > Shall we meet\n>> on Monday?"),
        ("m", 4, "> Shall we meet\n> on Monday?\nNo."),
        ("m", 5, "> words that nobody wrote\nHello"),
        ("other", 6, "> Tuesday is better.\nNew here"),
        ("m", 7, None), (None, 8, "alone"), ("m", 3, "Fine.\n> Tuesday is better."),
    ]
    rows = build_conversations(spark.createDataFrame(mails, "mailbox string, position long, text string")).collect()
    got = {r.position: (r.reply_to, r.conversation, r.depth, r.text) for r in rows}
    assert len(rows) == len(mails)
    assert got == {
        1: (None, 1, 0, "Shall we meet\non Monday?"), 2: (1, 1, 1, "Tuesday is better."), 3: (2, 1, 2, "Fine."), 4: (1, 1, 1, "No."),
        5: (None, 5, 0, "Hello"), 6: (None, 6, 0, "New here"), 7: (None, 7, 0, ""), 8: (None, 8, 0, "alone"),
    }


def test_secrets_are_found_and_masked(spark):
    """The credentials are random strings made up for this test."""
    random.seed(1)
    secret = lambda: "".join(random.choices("0123456789abcdef", k=40))
    keys = [secret() for _ in range(30)]
    texts = [f'some words here token = "{k}" and internationalisation follows' for k in keys]
    texts += ["see /usr/share/documentation/readme or 4716258050958645 and incomprehensibilities"] * 30 + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = secrets.scan_secrets(docs).collect()
    assert {r.candidate for r in found if r.is_secret} == set(keys)
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(docs).collect()}
    assert masked == {i: (t.replace(keys[i], secrets.MASK) if i < 30 else t) for i, t in enumerate(texts)}


def test_secrets_in_other_contexts(spark):
    """Random strings count as secrets wherever they stand; the credentials are made up for this test."""
    random.seed(2)
    secret = lambda: "".join(random.choices("abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789", k=32))
    contexts = ["Authorization: Bearer {}", "I think the password is {} for now", "send the header X-Auth-Token {} too", 'client = Client("glpat-{}")']
    keys = [secret() for _ in range(200)]
    texts = [contexts[i % 4].format(k) for i, k in enumerate(keys)]
    harmless = ["your-token-goes-here-2024", "replace_with_your_secret_key", "put-the-api-key-in-here-1"]
    texts += [f'token = "{h}"' for h in harmless] * 20 + [f'token = "{secret()}"' for _ in range(50)]
    found = secrets.scan_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    hits = {r.doc_id for r in found if r.is_secret}
    for k in range(4):
        assert len([i for i in range(k, 200, 4) if i in hits]) >= 48
    assert not {r.candidate for r in found if r.is_secret} & set(harmless)


def test_short_passwords_are_masked(spark):
    """The passwords are made up for this test."""
    cases = {
        'password = "hunter2024!" # then log in': 'password = "<secret>" # then log in',
        "pwd: 'Tr0ub4dor&3', user: ann": "pwd: '<secret>', user: ann",
        "DB_PASSWORD=k9$Vw!x2 and k9$Vw!x2 again": "DB_PASSWORD=<secret> and <secret> again",
        "use postgres://ann:Blue7!kite@db.example.org/trips": "use postgres://ann:<secret>@db.example.org/trips",
        "password = getpass() or None": None, "The password is stored safely": None, "max_tokens = 2048, author: Smith": None, 'password: "changeme"': None,
    }
    docs = spark.createDataFrame([(i, i, text) for i, text in enumerate(cases)], "doc_id long, n int, text string")
    expected = {i: masked or text for i, (text, masked) in enumerate(cases.items())}
    assert {r.n: r.text for r in secrets.mask_secrets(docs).collect()} == expected
    without_ids = docs.withColumn("doc_id", F.lit(None).cast("long"))
    assert {r.n: r.text for r in secrets.mask_secrets(without_ids).collect()} == expected


def test_trimmed_quotes_find_their_message(spark):
    """The messages are made up for this test."""
    mails = [
        (1, "Hi Bob,\nI looked at the plan. The bridge closes\nin May. We need another road."), (2, "Since when?\n> The bridge closes in May."),
        (3, "Which road?\n> in May. We need another road."), (4, "> Hi Bob,\n> words that nobody wrote\nHello"),
    ]
    rows = build_conversations(spark.createDataFrame([("m", *m) for m in mails], "mailbox string, position long, text string")).collect()
    assert {r.position: r.reply_to for r in rows} == {1: None, 2: 1, 3: 1, 4: None}


def test_repeated_texts_link_to_the_latest(spark):
    """The messages are made up for this test."""
    mails = [(1, "Thanks"), (2, "Welcome"), (3, "Thanks"), (4, "Sure\n> Thanks"), (5, "Thanks"), *((n, f"No {n}\n> Thanks" if n % 2 else "Thanks") for n in range(6, 200))]
    rows = build_conversations(spark.createDataFrame([("m", *m) for m in mails], "mailbox string, position long, text string")).collect()
    assert {r.position: r.reply_to for r in rows if r.reply_to} == {4: 3} | {n: n - 1 for n in range(7, 200, 2)}


def test_rare_words_leave_their_task():
    words = ["".join(pair) for pair in itertools.product("abcdefghijklmnopqrstuvwxyz", repeat=2)] + [f"long{c}{d}" for c in "abcdefghijklmnopqrst" for d in "abcdefghijklmnopqrst"]
    batch = pa.RecordBatch.from_pydict({"lang": ["en"], "text": [" ".join(words * 2)]})
    found = {r["word"]: r["n"] for out in quality._frequent_words(iter([batch])) for r in out.to_pylist()}
    assert found == dict.fromkeys(words, 2)


def test_forest_expression_equals_the_forest(spark):
    examples = secrets.made_examples(spark, ["the", "and"])
    forest = secrets.train_forest(examples, examples.limit(50))
    rows = examples.withColumn("own", secrets.forest_score(forest, F.array(*secrets.FEATURES)))
    judged = forest.transform(VectorAssembler(inputCols=secrets.FEATURES, outputCol="features").transform(rows))
    assert judged.where(F.abs(vector_to_array("probability")[1] - F.col("own")) > 1e-9).count() == 0
    assert judged.where("own > 0.5").count() > 100


def test_harmless_ids_are_no_secrets(spark):
    """Ids, links, file names, revisions and embedded data, all drawn at random for this test."""
    r = random.Random(77)
    drawn = lambda alphabet, n: "".join(r.choices(alphabet, k=n))
    mixed, hexadecimal = string.ascii_letters + string.digits, "0123456789abcdef"
    kinds = [
        lambda: f"The request {uuid.UUID(int=r.getrandbits(128))} timed out after two tries.",
        lambda: f"Watch it at https://www.tube.example/embed/{drawn(mixed + '-_', 11)} tonight.",
        lambda: f'<img alt="map" src="data:image/png;base64,{drawn(mixed + "+/", 120)}=="/>',
        lambda: f"The photo is https://pics.example.com/{drawn(mixed, 24)}.jpg by the author.",
        lambda: f"See https://code.example.org/team/tool/commit/{drawn(hexadecimal, 40)} for the change.",
    ]
    texts = [kind() for kind in kinds for _ in range(60)]
    found = secrets.scan_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    flagged = Counter(row.doc_id // 60 for row in found.where("is_secret").select("doc_id").distinct().collect())
    assert all(flagged[k] <= 3 for k in range(len(kinds))), flagged


def test_masking_many_secrets_and_marked_texts(spark):
    """Invented passwords: thousands in one text, some mentioned again, and texts with private-use characters."""
    r = random.Random(5)
    keys = ["".join(r.choices("abcdefghijkmnpqrstuvwxyz23456789", k=32)) for _ in range(3000)]
    text = "\n".join(f'token = "{k}"' for k in keys)
    rows = [(1, text), (2, f'{text} and {keys[7]} again'), (3, f'\ue000 token = "{keys[0]}" \ue000'), (4, None), (5, "\ue000")]
    masked = {row.doc_id: row.text for row in secrets.mask_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert masked[1].count(secrets.MASK) > 2950
    assert masked[2].endswith(f"and {secrets.MASK} again") or keys[7] in masked[1]
    assert masked[3] == f'\ue000 token = "{secrets.MASK}" \ue000'
    assert masked[4] is None and masked[5] == "\ue000"


def test_near_duplicates_with_odd_keys(spark):
    """Any number may be a key, and a row is judged by its own text."""
    one = " ".join(f"word{i}" for i in range(300))
    other = " ".join(f"term{i}" for i in range(300))
    rows = [(-5, one), (-1, one + " end"), (3, other), (3, one), (None, other), (None, "alone " * 9), (7, other), (7, other)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    groups = simhash.near_duplicate_groups(docs).collect()
    assert sorted((r.key is None, r.key or 0, r.component or 0) for r in groups) == [(False, -5, -5), (False, -1, -5), (False, 3, -5), (False, 3, 3), (False, 7, 3), (False, 7, 3), (True, 0, 0), (True, 0, 3)]
    kept = simhash.keep_one_of_each_group(docs).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(-5, one), (0, "alone " * 9), (3, other)]
    twice = simhash.keep_one_of_each_group(spark.createDataFrame([(1, one), (1, one)], "doc_id long, text string"))
    assert twice.count() == 1


def test_sorted_tables_pack_as_well_as_mixed_ones(spark):
    long, short = (spark.range(at, at + 400).select(F.col("id").alias("doc_id"), F.lit(" the" * n).alias("text")).coalesce(1) for at, n in ((0, 1499), (1000, 499)))
    packed = pack_documents(long.union(short), tokenizer_file("byte_bpe_50k.tiktoken")).cache()
    assert packed.count() == 800 and packed.agg(F.sum("length")).first()[0] == 400 * 2000
    assert packed.select("sequence_id").distinct().count() <= 404


def test_short_texts_have_fingerprints_of_their_own():
    prints = [fingerprint_text(f"word{i}") for i in range(200)]
    assert len(set(prints)) == 200
    assert max(likeness_of(a, b) for a, b in itertools.combinations(prints, 2)) < 0.25
    assert likeness_of(fingerprint_text("a b c d e f"), fingerprint_text("a b c d e f")) == 1


def test_numerals_are_no_language():
    classifier = Classifier({"en": b"the cat sat on the mat", "de": "die katze saß auf der matte".encode()})
    assert classifier.predict("½ ²")[0] == "und" and classifier.predict("the cat sat on the mat ½")[0] == "en"


def test_url_filter_keeps_clashing_columns(spark):
    pages = spark.createDataFrame([("https://a.org/x", 1, 2, 3), (None, 4, 5, 6)], "url string, key int, best int, listed int")
    rules = spark.createDataFrame([("org/", "allow")], "rule string, verdict string")
    judged = judge_urls(pages, rules, spark.createDataFrame([("https://b.com/",)], "url string"))
    assert sorted((r.key, r.best, r.listed, r.rule or "", r.verdict) for r in judged.collect()) == [(1, 2, 3, "org/", "allow"), (4, 5, 6, "", "allow")]


def test_sample_holds_the_lowest_hashes_of_each_class(spark):
    rows = spark.range(5000).selectExpr("id % 3 as label", "xxhash64(id) as hash").where("label < 2 or hash % 500 = 0")
    got, all_rows = (sorted(map(tuple, df.collect())) for df in (lowest_hashes(rows, "label", "hash", 40), rows))
    assert got == [r for label in range(3) for r in [r for r in all_rows if r[0] == label][:40]]
