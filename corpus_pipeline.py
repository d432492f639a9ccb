"""Pipeline stages that turn raw documents into token ids for model training.

Each stage consumes the previous stage's output, and all but the last preserve the input columns.
Every stage handles nulls in any column, text of any length, duplicate rows, arbitrary extra
columns and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct

from loanloom.llm.bpe import BytePairCodec, tokenize
from loanloom.llm.decontamination import find_leaks
from loanloom.llm.documents import ID, TEXT, repartition_small_input
from loanloom.llm.jobs import WORD_TOKENIZER
from loanloom.llm.language import identify_languages, train_dictionaries
from loanloom.llm.minhash import drop_near_duplicates
from loanloom.llm.secrets import redact_secrets
from loanloom.llm.vocabulary import get_tokenizer_uri
from loanloom.sources.tables import read_table
from loanloom.storage import (
    address,
    exists,
    new_unique_path,
    move_file,
    read_json,
    scratch_space,
    write_json,
    write_table,
)

PROGRESS_FILE = "progress.json"


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no letters or no clearly identified language.

    The language dictionaries are trained on the labelled corpus.
    """
    dictionaries = train_dictionaries(read_table(spark, sf_dir, "documents"))
    return (
        identify_languages(_wrap_row_in_struct(docs), dictionaries)
        .filter("NOT rejected")
        .select("row.*")
    )


def keep_originals(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate rows and near-duplicates, keeping the smallest id in each group."""
    return drop_near_duplicates(repartition_small_input(docs))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    flagged_df = find_leaks(
        _wrap_row_in_struct(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter("NOT contaminated").select("row.*")


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a marker and update n_chars. Other rows are unchanged."""
    n_chars = expr(f"IF(size(secrets) > 0, length({TEXT}), row.n_chars)")
    redacted_row = col("row").withField(TEXT, col(TEXT)).withField("n_chars", n_chars)
    return (
        redact_secrets(_wrap_row_in_struct(docs))
        .select(redacted_row.alias("row"))
        .select("row.*")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, token count and decoded text. Null text is treated as empty."""
    codec = BytePairCodec(spark, get_tokenizer_uri(WORD_TOKENIZER))
    encoded_df = tokenize(repartition_small_input(docs.select(ID, TEXT)), codec)
    return encoded_df.selectExpr(
        ID, "bigint(size(input_ids)) AS n_tokens", "input_ids", "decoded"
    )


STAGES = [
    ("language_id", keep_identified),
    ("near_dedup", keep_originals),
    ("decontamination", keep_uncontaminated),
    ("secret_scan", redact),
    ("bpe_encoding", encode),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run the stages on ``documents``, writing each result to ``<stage>.parquet``.

    ``progress.json`` records the input directory and the output row count of each completed stage.
    With ``resume``, an interrupted run continues after its last completed stage. The input must be
    the same and unchanged.
    """
    folder = output_dir or new_unique_path(spark, "corpus")
    source = address(spark, sf_dir)
    kept_rows = _load_completed_stages(spark, folder, source) if resume else {}
    _save_progress(spark, folder, source, kept_rows)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{folder}/{name}.parquet"
        if name in kept_rows:
            docs = spark.read.parquet(path)
            continue
        with scratch_space(spark):
            docs = write_table(stage(spark, docs, sf_dir), path)
        kept_rows[name] = docs.count()
        _save_progress(spark, folder, source, kept_rows)
    return docs


def _load_completed_stages(
    spark: SparkSession, folder: str, source: str
) -> dict[str, int]:
    """Return the row counts of the stages completed by a previous run in ``folder``."""
    if not exists(spark, f"{folder}/{PROGRESS_FILE}"):
        return {}
    progress = read_json(spark, f"{folder}/{PROGRESS_FILE}")
    completed = list(progress["kept_rows"])
    if progress["source"] != source or completed != [
        name for name, _ in STAGES[: len(completed)]
    ]:
        raise ValueError(f"{folder} holds a run with another input or other stages")
    return progress["kept_rows"]


def _save_progress(
    spark: SparkSession, folder: str, source: str, kept_rows: dict[str, int]
) -> None:
    """Write progress to a temporary file and rename it, so a crash cannot leave it truncated."""
    write_json(
        spark,
        f"{folder}/{PROGRESS_FILE}.partial",
        {"source": source, "kept_rows": kept_rows},
    )
    move_file(spark, f"{folder}/{PROGRESS_FILE}.partial", f"{folder}/{PROGRESS_FILE}")


def _wrap_row_in_struct(docs: DataFrame) -> DataFrame:
    """Select id, text and the full row as a struct, so added columns cannot overwrite the input."""
    return repartition_small_input(docs).select(ID, TEXT, struct("*").alias("row"))
