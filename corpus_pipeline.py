"""From raw documents to packed training sequences, in five stages.

Each stage's result is written as Parquet and read again as the next one's input, so a stage that
fails repeats alone and no plan grows across stages. Null and empty texts are never toxic, hold no secrets and are copies
of each other; repeated rows are copies too. Further columns, whatever their names, go through all but the last stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vidlens.llm.mixing import mixed_documents
from vidlens.llm.near_duplicates import without_near_duplicates
from vidlens.llm.packing import pack, read_tokenizer
from vidlens.llm.secret_scan import redacted
from vidlens.llm.toxicity import model_for, without_toxic
from vidlens.session import materialize, new_run_folder, read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labelled ones, does not reject."""
    return without_toxic(docs, model_for(docs, read_table(spark, data_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return without_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets replaced by a mark."""
    return redacted(docs, new_run_folder(spark, "secret-ledger"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """A row for each time that the mix of sources takes a document."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each document's tokens lie in the training sequences."""
    return pack(docs, read_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
