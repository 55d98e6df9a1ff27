"""Ready-made text queries over a folder of tables; each returns a lazy DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.llm import fingerprint as fp
from tripledger.llm.divergence import source_divergence, term_stripes
from tripledger.llm.language import identify_language, language_dictionaries
from tripledger.llm.packing import pack_documents
from tripledger.llm.phrases import collocations, frequent_phrases
from tripledger.llm.quality import language_references, quality
from tripledger.llm.secrets import scan_secrets
from tripledger.llm.simhash import near_duplicate_groups
from tripledger.llm.tokens import encode_documents
from tripledger.llm.top_k import top_k
from tripledger.llm.toxicity import fit_toxicity, toxicity


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _fold(n: int):
    """Which of n parts a document belongs to, by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % n


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word and repetition counts of every document, and whether its text reads like prose of a known language."""
    docs = documents(spark, data_dir)
    return docs.select("doc_id", quality(F.col("text"), language_references(docs)).alias("q")).select("doc_id", "q.*")


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a third of the documents is held out from learning."""
    docs = documents(spark, data_dir)
    held_out = F.coalesce(_fold(3) == 1, F.lit(False))
    dictionaries = language_dictionaries(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), identify_language(F.col("text"), dictionaries).alias("p")).select("doc_id", "held_out", "p.*")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest id among its near-duplicates."""
    groups = near_duplicate_groups(documents(spark, data_dir))
    return groups.select(F.col("key").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every string in the documents that could be a credential, with the forest's verdict."""
    return scan_secrets(documents(spark, data_dir))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the documents is held out from learning."""
    docs = documents(spark, data_dir)
    held_out = F.coalesce(_fold(5) == 0, F.lit(False))
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), fit_toxicity(docs, labels)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def token_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    definition = tokenizer_file("word_bpe_49k.json", tokenizer_dir).decode()
    encoded = encode_documents(documents(spark, data_dir).select("doc_id", "text"), definition)
    return encoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place of every document piece in training sequences of 2048 tokens."""
    return pack_documents(documents(spark, data_dir), tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and of an edited version whose second half comes from the next document."""
    rows = documents(spark, data_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = fp.with_next(rows.withColumn("fingerprint", fp.fingerprint(F.col("text"))), "doc_id", ["text", "fingerprint"])
    n = F.char_length("text")
    half = F.floor(n / 2).cast("int")
    edited = rows.select("doc_id", n.alias("n_chars"), "fingerprint", "next_fingerprint", F.concat(F.left("text", n - half), F.left("next_text", half)).alias("edited"))
    marked = edited.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", fp.fingerprint(F.col("edited")).alias("edited_fingerprint"), "next_fingerprint")
    return marked.select(
        "doc_id", F.col("n_chars").cast("long").alias("n_chars"), "edited_sha256", "fingerprint", "edited_fingerprint",
        fp.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"), fp.likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return top_k(vectors, vectors.where(F.col("vec_id") % 100 == 0), k=10)


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most clearly."""
    return collocations(frequent_phrases(documents(spark, data_dir)))


def source_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances between the vocabularies of a language's sources, and 50 telling terms of each source."""
    return source_divergence(term_stripes(documents(spark, data_dir)))
