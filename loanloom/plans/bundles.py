"""Jobs that validate, unpack, score and export JSON requests.

Requests are read from the ``score_requests`` table, or from JSON files in ``requests_dir`` if it is
set, in which case each file's relative path is its request id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanloom.credit.builder import FeatureBuilder
from loanloom.credit.scoring import CreditModel, all_outcomes
from loanloom.credit.tables import add_client_key, filter_to_applications
from loanloom.ml.encoding import find_unseen_categories, build_vocabulary
from loanloom.operators.joins import left_join_summary
from loanloom.operators.sampling import sample_rows
from loanloom.plans.folders import resolve_output_dir
from loanloom.plans.modelling import fit_and_save
from loanloom.schemas import (
    APPLICATIONS,
    CLIENT_KEY,
    HISTORY_TABLES,
    LABEL,
    REQUEST_KEY,
)
from loanloom.session import run_concurrently
from loanloom.sources import bundle_reader, bundle_writer
from loanloom.sources.tables import read_credit_tables, read_table
from loanloom.storage import materialize, scratch_space, tidy, write_table, write_tables


@tidy
def validate_bundles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    requests_dir: str | None = None,
) -> DataFrame:
    """Return each request's validation result and quarantine invalid requests with their bodies."""
    validated_df = materialize(
        bundle_reader.check_requests(_read_requests(spark, data_dir, requests_dir))
    )
    _quarantine_invalid_requests(
        validated_df, resolve_output_dir(spark, data_dir, output_dir)
    )
    return validated_df.drop("body")


@tidy
def unpack_bundles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    requests_dir: str | None = None,
) -> DataFrame:
    """Write valid requests to seven typed tables and return their values in long format."""
    parsed_df = _load_parsed_requests(spark, data_dir, requests_dir)
    write_tables(
        bundle_reader.typed_tables(parsed_df),
        resolve_output_dir(spark, data_dir, output_dir),
    )
    return bundle_reader.present_cells(parsed_df)


@tidy
def bundle_features(
    spark: SparkSession, data_dir: str, requests_dir: str | None = None
) -> DataFrame:
    """Build ratio and history features for each valid request, using only that request's rows."""
    parsed_df = _load_parsed_requests(spark, data_dir, requests_dir)
    tables = bundle_reader.typed_tables(parsed_df, first_application_only=True)
    return FeatureBuilder.engineered().transform(tables, scope=[REQUEST_KEY])


@tidy
def score_bundles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    requests_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score each request once with the model in ``model_dir``, training one if none is given.

    Writes ``responses.parquet`` and quarantines invalid requests with their failure reason. Requests
    scored from only one of a client's several documents are listed in ``partial_requests.parquet``.
    """
    output_path = resolve_output_dir(spark, data_dir, output_dir)
    if model_dir is None:
        model_dir = f"{output_path}/model"
        # Parsing does not depend on the model, so it can use the cores that training leaves idle.
        parsed_df, _ = run_concurrently(
            spark,
            lambda: _load_parsed_requests(spark, data_dir, requests_dir),
            lambda: fit_and_save(spark, data_dir, model_dir),
        )
    else:
        parsed_df = _load_parsed_requests(spark, data_dir, requests_dir)
    responses_df = CreditModel.load(model_dir).answer(parsed_df)
    partial_df = bundle_reader.partial_requests(parsed_df)
    output_tables = write_tables(
        {"responses": responses_df, "partial_requests": partial_df}, output_path
    )
    return all_outcomes(
        output_tables["responses"], _quarantine_invalid_requests(parsed_df, output_path)
    )


@tidy
def unseen_categories(
    spark: SparkSession, data_dir: str, requests_dir: str | None = None
) -> DataFrame:
    """Report categorical values in requests that do not appear in the credit tables."""
    tables = read_credit_tables(spark, data_dir)
    vocabulary_df, parsed_df = run_concurrently(
        spark,
        lambda: materialize(
            build_vocabulary(tables, [table.name for table in HISTORY_TABLES])
        ),
        lambda: _load_parsed_requests(spark, data_dir, requests_dir),
    )
    values_df = bundle_reader.present_cells(parsed_df).withColumnRenamed(
        "text_value", "category"
    )
    unseen_df = find_unseen_categories(values_df, vocabulary_df, source=REQUEST_KEY)
    return unseen_df.withColumnsRenamed(
        {"category": "unseen_value", "source_count": "request_count"}
    )


@tidy
def export_client_bundles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rows_per_document: int = bundle_writer.ROWS_PER_DOCUMENT,
    compression: str = "gzip",
) -> DataFrame:
    """Export each applicant's rows as JSON Lines to ``bundles.jsonl`` and return the row counts."""
    tables = read_credit_tables(spark, data_dir)
    path = f"{resolve_output_dir(spark, data_dir, output_dir)}/bundles.jsonl"
    with scratch_space(spark):
        bundles_df = bundle_writer.to_bundles(add_client_key(tables), rows_per_document)
        bundle_writer.write_bundle_lines(bundles_df, path, compression)
    history_prefixes = ("bureau", "balance", "previous", "pos", "payment", "card")
    return bundle_writer.count_exported_rows(spark, path).toDF(
        CLIENT_KEY, *(f"{prefix}_rows" for prefix in history_prefixes), "missing_cells"
    )


@tidy
def example_bundles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    per_class: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Sample applicants per label and write each to ``Example_<label>_<n>/data.json``."""
    tables = read_credit_tables(spark, data_dir)
    sample_df = materialize(
        sample_rows(tables[APPLICATIONS.name], CLIENT_KEY, per_class, seed, per=[LABEL])
    )
    documents_df = bundle_writer.to_unsplit_bundles(
        add_client_key(filter_to_applications(tables, sample_df))
    )
    examples_df = materialize(
        left_join_summary(sample_df, documents_df, [CLIENT_KEY]).selectExpr(
            LABEL,
            "int(draw_no - 1) AS example_no",
            f"concat_ws('_', 'Example', {LABEL}, draw_no - 1) AS folder",
            CLIENT_KEY,
            "document",
        )
    )
    bundle_writer.write_bundle_files(
        examples_df, resolve_output_dir(spark, data_dir, output_dir)
    )
    return examples_df


def _read_requests(
    spark: SparkSession, data_dir: str, requests_dir: str | None
) -> DataFrame:
    if requests_dir:
        return bundle_reader.read_request_files(spark, requests_dir)
    return read_table(spark, data_dir, "score_requests")


def _load_parsed_requests(
    spark: SparkSession, data_dir: str, requests_dir: str | None
) -> DataFrame:
    requests_df = bundle_reader.distinct_requests(
        _read_requests(spark, data_dir, requests_dir)
    )
    return materialize(bundle_reader.parse_requests(requests_df))


def _quarantine_invalid_requests(validated_df: DataFrame, output_dir: str) -> DataFrame:
    return write_table(
        bundle_reader.invalid_requests(validated_df),
        f"{output_dir}/invalid_requests.parquet",
    )
