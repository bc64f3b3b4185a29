"""Secrets in texts, through a ledger of contents that were already scanned.

Every text is known by the SHA-256 of its content. The ledger is a folder of Parquet parts with one
row for each content and rule version that was scanned, clean ones included. A run scans only the
pairs that the ledger lacks and appends them; what was found is then joined back to every row that
has the content, and unless very many contents have secrets, the rows stay where they are. A text that comes back in a later version, or under many ids, is scanned once.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlens.llm.common import map_batches, other_columns
from vidlens.session import materialize, new_run_folder, read_table

RULE_VERSION = 1
SPANS = "array<struct<start:int,end:int,kind:string>>"
LEDGER = f"blob string, rule_version int, spans {SPANS}"
KINDS = ("assign", "access", "hex")
MAX_BROADCAST_FINDINGS = 100_000  # contents with secrets that are sent to all tasks; more are joined by a shuffle
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
# A run of these characters is matched whole, so asking for the length at once finds the same runs.
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) in characters, by start, then kind."""
    found = [(*m.span(), 0) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    found += [(*m.span(), 1) for m in ACCESS.finditer(text)]
    found += [(*m.span(), 2) for m in HEX.finditer(text)]
    return [(start, end, KINDS[kind]) for start, end, kind in sorted(found, key=lambda x: (x[0], x[2]))]


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """What was scanned so far; nothing if the folder does not exist yet."""
    try:
        return spark.read.schema(LEDGER).parquet(ledger)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER)


def scan_new(docs: DataFrame, ledger: str, rule_version: int = RULE_VERSION) -> None:
    """Scan the contents (``blob``, ``text``) that the ledger lacks under this rule version."""
    seen = read_ledger(docs.sparkSession, ledger).where(F.col("rule_version") == rule_version).select("blob")
    unseen = docs.select("blob", "text").dropDuplicates(["blob"]).join(seen, "blob", "left_anti")

    def make():
        return lambda batch: pd.DataFrame({"blob": batch["blob"], "rule_version": rule_version,
                                           "spans": [find_secrets(text) for text in batch["text"]]})

    map_batches(unseen, make, LEDGER).write.mode("append").parquet(ledger)


def with_secrets(docs: DataFrame, ledger: str, rule_version: int = RULE_VERSION) -> DataFrame:
    """``docs`` with ``spans``, the secrets in ``text``: start, end (exclusive) and kind of each.

    Null and empty texts have none. Repeated rows stay. A column named ``spans`` is replaced.
    """
    text = F.coalesce("text", F.lit(""))
    blob = F.sha2(text.cast("binary"), 256)
    scan_new(docs.select(blob.alias("blob"), text.alias("text")), ledger, rule_version)
    found = (read_ledger(docs.sparkSession, ledger).where((F.col("rule_version") == rule_version) & (F.size("spans") > 0))
             .dropDuplicates(["blob"]).select(F.col("blob").alias("_blob"), F.col("spans").alias("_spans")))
    found = materialize(found, "findings")
    if found.count() <= MAX_BROADCAST_FINDINGS:
        found = F.broadcast(found)
    plain = docs.drop("spans")
    return (plain.withColumn("_blob", blob).join(found, "_blob", "left")
            .select(*(F.col(f"`{c}`") for c in plain.columns), F.coalesce("_spans", F.array().cast(SPANS)).alias("spans")))


def redacted(docs: DataFrame, ledger: str) -> DataFrame:
    """``docs`` with each secret replaced by ``[secret]`` and ``n_chars``, if there is one, set anew.

    Overlapping secrets are replaced together. Rows without secrets, null texts included, are unchanged.
    """
    marked = with_secrets(docs.select("text", other_columns(docs, "text")), ledger)
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))

    def cut(done, span):
        clear = F.substring("text", done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        mark = F.when(span["start"] >= done["at"], F.lit("[secret]")).otherwise("")
        return F.struct(F.concat(done["text"], clear, mark).alias("text"), F.greatest(done["at"], span["end"]).alias("at"))

    whole = F.aggregate("spans", start, cut, lambda done: F.concat(done["text"], F.substring("text", done["at"] + 1, F.char_length("text"))))
    has = F.size("spans") > 0
    out = marked.withColumn("_clean", F.when(has, whole).otherwise(F.col("text")))
    row = lambda name: F.col(f"_row.`{name}`")
    changed = {"text": F.col("_clean")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(has, F.char_length("_clean")).otherwise(row("n_chars")).cast(docs.schema["n_chars"].dataType)
    return out.select(*(changed.get(c, row(c)).alias(c) for c in docs.columns))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's secrets: counts by kind, all spans, and their digest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = with_secrets(docs.select("doc_id", "text"), new_run_folder(spark, "secret-ledger")).drop("text")
    spans = F.concat_ws(",", F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    counts = [(F.size("spans") - F.size(F.array_remove(F.col("spans.kind"), kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))
