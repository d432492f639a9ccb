"""Corpus jobs that read the documents, pages, labels and benchmark tables from a directory."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from loanloom.functions.sql import is_in
from loanloom.llm.bpe import BytePairCodec
from loanloom.llm.capture_index import build_index
from loanloom.llm.decontamination import find_leaks
from loanloom.llm.documents import ID, TEXT, repartition_small_input
from loanloom.llm.language import identify_languages, train_dictionaries
from loanloom.llm.minhash import MinHash, group_near_duplicates
from loanloom.llm.repeats import remove_repeats
from loanloom.llm.secrets import HIGH_CONFIDENCE_KINDS, find_secrets
from loanloom.llm.syncmers import add_anchors, digest
from loanloom.llm.tasks import make_arrow_udf, arrow_schema
from loanloom.llm.token_files import audit_documents, write_token_files
from loanloom.llm.toxicity import train_toxicity
from loanloom.llm.vocabulary import get_tokenizer_uri
from loanloom.llm.warc import read_archives, write_archives
from loanloom.operators.joins import lookup_join
from loanloom.sources.tables import read_table
from loanloom.storage import new_unique_path, tidy, write_table

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"

_DIGEST_SCHEMA = "n_tokens bigint, ids_sha256 string, decoded_sha256 string"


@tidy
def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC archives, read them back, and write a sorted capture index."""
    archive_dir = output_dir or new_unique_path(spark, "archives")
    write_archives(
        repartition_small_input(read_table(spark, data_dir, "pages")), archive_dir
    )
    index_df = write_table(
        build_index(read_archives(spark, archive_dir)), f"{archive_dir}/index.parquet"
    )
    leading_cols = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    return index_df.select(
        *leading_cols, *(name for name in index_df.columns if name not in leading_cols)
    )


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's syncmer anchors and a fingerprint of those anchors."""
    anchored_df = add_anchors(_load_documents(spark, data_dir))
    return anchored_df.selectExpr(ID, f"{digest('anchors')} AS fingerprint", "anchors")


def repeated_passages(
    spark: SparkSession, data_dir: str, min_chars: int = 120, passage_words: int = 50
) -> DataFrame:
    """Deduplicate lines and passages, keeping the first occurrence, and list the removed spans.

    Duplicate whole lines are removed regardless of length. ``min_chars`` and ``passage_words``
    set the length thresholds for passages.
    """
    docs = _load_documents(spark, data_dir).select(ID, TEXT)
    deduped_df = remove_repeats(docs, min_chars=min_chars, passage_words=passage_words)
    return deduped_df.selectExpr(
        ID,
        "bigint(size(removed)) AS n_removed",
        "aggregate(removed, 0L, (total, cut) -> total + cut.end - cut.start) AS removed_chars",
        "bigint(size(filter(removed, cut -> cut.kind = 'passage'))) AS n_passages",
        "removed",
        TEXT,
    )


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on an 80% split of the documents and predict the language of every document."""
    held_out = expr(f"{_fold_expression(5)} = 0")
    dictionaries = train_dictionaries(
        read_table(spark, data_dir, "documents").filter(~held_out)
    )
    predictions_df = identify_languages(_load_documents(spark, data_dir), dictionaries)
    return predictions_df.select(
        ID, held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def encode_and_decode(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Round-trip each document; return its token count and digests of the ids and decoded text."""
    codec = BytePairCodec(spark, tokenizer or get_tokenizer_uri(WORD_TOKENIZER))
    summary_type = pa.struct(arrow_schema(_DIGEST_SCHEMA))

    def summarize_batch(results: pa.StructArray) -> pa.Array:
        return pa.array(list(map(_compute_digests, *results.flatten())), summary_type)

    summary = make_arrow_udf(summarize_batch, _DIGEST_SCHEMA)(
        codec.round_trip(col(TEXT))
    )
    return (
        _load_documents(spark, data_dir)
        .select(ID, summary.alias("summary"))
        .select(ID, "summary.*")
    )


def export_tokens(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write token ids to Arrow files, then read back each document's location and checksum."""
    token_dir = output_dir or new_unique_path(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    write_token_files(docs, tokenizer or get_tokenizer_uri(BYTE_TOKENIZER), token_dir)
    return audit_documents(spark, token_dir)


def near_duplicates(spark: SparkSession, data_dir: str, percent: int = 85) -> DataFrame:
    """Group near-duplicate documents and mark the lowest id in each group as kept.

    Documents match if the Jaccard similarity of their five-word shingles is at least ``percent``.
    """
    return group_near_duplicates(_load_documents(spark, data_dir), MinHash(percent))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the benchmark items that each document contains, verbatim or slightly edited."""
    leaks_df = find_leaks(
        _load_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return leaks_df.selectExpr(
        ID, "contaminated", "bigint(size(leaks)) AS n_leaks", "leaks", "short_leaks"
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Train a positive-unlabelled toxicity model on a two-thirds split and score every document.

    Negative labels are used only to estimate the class prior.
    """
    held_out = expr(f"{_fold_expression(3)} = 1")
    labels_df = read_table(spark, data_dir, "labels").filter(~held_out)
    prior = labels_df.selectExpr(
        "(count_if(toxic = 1) + 1) / (count(toxic) + 2)"
    ).first()[0]
    unlabelled_df = read_table(spark, data_dir, "documents").filter(~held_out)
    toxic_df = lookup_join(
        unlabelled_df, labels_df.filter("toxic = 1").select(ID), [ID], "left_semi"
    )
    scored_df = train_toxicity(toxic_df, unlabelled_df, prior).score(
        _load_documents(spark, data_dir), threshold
    )
    return scored_df.select(ID, held_out.alias("held_out"), "score", "predicted")


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count high-confidence secrets per document and list them with related credential parts."""
    spans_template = (
        "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    )
    high_confidence_sql = (
        f"filter(secrets, s -> {is_in('s.kind', HIGH_CONFIDENCE_KINDS)})"
    )
    return find_secrets(_load_documents(spark, data_dir)).selectExpr(
        ID,
        *(
            f"bigint(size(filter(secrets, s -> s.kind = '{k}'))) AS n_{k}"
            for k in HIGH_CONFIDENCE_KINDS
        ),
        f"sha2({spans_template.format(high_confidence_sql)}, 256) AS base_sha256",
        f"{spans_template.format('secrets')} AS spans",
    )


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(read_table(spark, data_dir, "documents"))


def _fold_expression(num_folds: int) -> str:
    return f"crc32(string({ID})) % {num_folds}"


def _compute_digests(
    ids: pa.ListScalar, decoded: pa.StringScalar
) -> tuple[int, str, str]:
    buffers = (ids.values.to_numpy().astype("<u4"), decoded.as_buffer())
    return len(ids), *(hashlib.sha256(buffer).hexdigest() for buffer in buffers)
