"""Pipeline from raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns a DataFrame that is written
as Parquet and read again for the next one. All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripledger.llm.jobs import documents, tokenizer_file
from tripledger.llm.language import reject_undetermined
from tripledger.llm.packing import pack_documents
from tripledger.llm.quality import reject_low_quality
from tripledger.llm.secrets import mask_secrets
from tripledger.llm.simhash import keep_one_of_each_group
from tripledger.sources.storage import staged


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that are too short, repeat themselves or do not read like prose."""
    return reject_low_quality(docs)


def language_identification(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts whose language is unclear."""
    return reject_undetermined(docs)


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one_of_each_group(docs)


def secret_removal(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask credentials in the texts; every document stays."""
    return mask_secrets(docs)


def sequence_packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document piece in a training sequence."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", quality_rules),
    ("language ID", language_identification),
    ("SimHash near-dedup", near_duplicate_removal),
    ("secret scans", secret_removal),
    ("best-fit packing", sequence_packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of the folder."""
    docs = documents(spark, data_dir)
    for _, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
