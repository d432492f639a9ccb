"""Test that streaming results match batch results across micro-batch boundaries and restarts."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from loanloom.plans import arrivals, features_sql
from loanloom.schemas import CREDIT_TABLES
from loanloom.sources import batches
from tests import plain_bundles
from tests.support import assert_same_rows, read_rows, rows, run_duckdb_query


@pytest.fixture(params=["before the commit", "after the commit"])
def stop_next_batch(request, monkeypatch):
    """Return a function that makes the next batch fail after its tables are written."""
    commit = batches.move_file

    def fail_once(*args):
        monkeypatch.setattr(batches, "move_file", commit)
        if request.param == "after the commit":
            commit(*args)
        raise RuntimeError("stopped for the test")

    return lambda: monkeypatch.setattr(batches, "move_file", fail_once)


def test_payment_features_match_batch_results_after_restart(
    spark, hostile, tmp_path, stop_next_batch
):
    payments = pq.read_table(f"{hostile}/installments_payments.parquet")
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def write_input_file(part: int) -> None:
        pq.write_table(payments[part::3], input_dir / f"{part}.parquet")

    def run_stream():
        return arrivals.stream_payment_features(
            spark, str(input_dir), str(tmp_path / "out"), files_per_batch=1
        )

    write_input_file(0)
    assert rows(run_stream(), "sum(INSTAL_COUNT)") == [(len(payments[0::3]),)]
    assert list(tmp_path.glob("out/_checkpoint/state/**/*.changelog"))
    write_input_file(1)
    write_input_file(2)
    stop_next_batch()
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        run_stream()
    assert_same_rows(
        run_stream().toArrow(),
        run_duckdb_query(features_sql.PAYMENT_STATISTICS, hostile),
        1e-6,
    )


@pytest.fixture(scope="module")
def sent(tiny) -> list[tuple[int, str | None]]:
    requests = [
        (row["request_id"], row["body"]) for row in read_rows(tiny, "score_requests")
    ]
    return requests + [
        (-index, body)
        for index, body in enumerate(plain_bundles.make_edge_case_bodies(), 1)
    ]


def test_requests_are_ingested_exactly_once_across_redeliveries_and_restarts(
    spark, sent, tmp_path, stop_next_batch
):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "out")
    plain_bundles.write_requests(input_dir / "first.parquet", sent[::2] * 3)
    arrivals.ingest_request_stream(spark, str(input_dir), output_dir)
    plain_bundles.write_requests(input_dir / "second.parquet", sent)
    stop_next_batch()
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        arrivals.ingest_request_stream(spark, str(input_dir), output_dir)
    actual = rows(arrivals.ingest_request_stream(spark, str(input_dir), output_dir))

    statuses = {key: plain_bundles.get_validation_status(body) for key, body in sent}
    expected = []
    for key, body in dict(sent).items():
        for table in CREDIT_TABLES if statuses[key] == "ok" else ():
            table_rows = plain_bundles.parse_table_rows(body, table).values()
            null_count = sum(
                value is None
                for row in table_rows
                for name, value in row.items()
                if name != "TARGET"
            )
            expected.append((key, table.name, len(table_rows), null_count))
    assert actual == sorted(expected)
    invalid_df = (
        batches.BatchedTables(spark, output_dir).read("invalid_requests").drop("body")
    )
    assert rows(invalid_df) == sorted(
        item for item in statuses.items() if item[1] != "ok"
    )
