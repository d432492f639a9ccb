"""Tests for CSV exports, image directories, batched tables and shared storage."""

from __future__ import annotations

import math
import struct
from collections import Counter
from types import SimpleNamespace

import pandas as pd
import pytest

from loanloom import storage
from loanloom.plans import dashboard, enrichment, relations
from loanloom.schemas import CREDIT_TABLES
from loanloom.session import parallel_map
from loanloom.sizing import create_local_df
from loanloom.sources.batches import BatchedTables
from loanloom.sources.csv_tables import read_csv, write_csv_tables
from loanloom.sources.images import decode_image_sizes
from loanloom.sources.tables import read_credit_tables
from tests.hostile import EDGE_CASE_DOUBLES, EDGE_CASE_TEXTS
from tests.support import read_rows, rows


def as_exported(value: object) -> object:
    return (
        None
        if value == "" or isinstance(value, float) and not math.isfinite(value)
        else value
    )


def test_csv_export_round_trips_and_overwrites_previous_export(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "#note",
        '"',
        '""',
        "\\",
        '\\"',
        "\n",
        "\r",
        "\t",
        "t",
        "\0a",
        "﻿a",
        "x" * 99_999,
    ]
    numbers = [*EDGE_CASE_DOUBLES, 0.1 + 0.2, 5e-324, 1.7e308] * 3
    data = [(text, x, -(2**63)) for text, x in zip(texts, numbers)] + [
        (None, None, None)
    ] * 2
    df = create_local_df(spark, data, "t string, `x, y` double, n long")
    for _ in range(2):
        reloaded_df = write_csv_tables({"odd": df}, str(tmp_path / "new"))["odd"]
    assert reloaded_df.dtypes == df.dtypes
    assert Counter(rows(reloaded_df)) == Counter(
        tuple(map(as_exported, row)) for row in data
    )


def test_reads_credit_tables_from_csv_with_index_column(spark, tiny, tmp_path):
    for table in CREDIT_TABLES:
        pdf = pd.read_parquet(f"{tiny}/{table.name}.parquet")
        pdf[pdf.columns[::-1]].to_csv(
            tmp_path / f"{table.export_name}.csv", na_rep="NA"
        )
    for name, df in read_credit_tables(spark, str(tmp_path)).items():
        expected = (
            tuple(map(as_exported, row.values())) for row in read_rows(tiny, name)
        )
        assert Counter(rows(df)) == Counter(expected)


def test_dashboard_report_reads_dashboard_export(spark, tiny, tmp_path):
    dashboard.dashboard_export(spark, tiny, str(tmp_path))
    report_df = dashboard.dashboard_report(
        spark, str(tmp_path), score="SCORE", views_dir=tiny
    )
    exported_count = sum(
        row["CODE_GENDER"] != "XNA" for row in read_rows(tiny, "application_train")
    )
    assert set(rows(report_df, "total_count")) == {(exported_count,)}
    assert rows(report_df) == rows(
        dashboard.dashboard_report(spark, str(tmp_path), views_dir=tiny)
    )


def test_job_rejects_input_dir_as_output_dir(spark, hostile):
    with pytest.raises(ValueError, match="must not be the input folder"):
        relations.cascade_subset(spark, hostile, f"file://{hostile}/")


def test_image_catalog_from_directory_matches_table_source(spark, hostile, tmp_path):
    for row in read_rows(hostile, "image_files"):
        (tmp_path / row["image"]).write_bytes(row["content"])
    actual = rows(enrichment.image_catalog(spark, hostile, images_dir=str(tmp_path)))
    assert actual == rows(enrichment.image_catalog(spark, hostile))
    assert {row[3] for row in actual} == {"ok", "unreadable", "no_file"}


def test_decode_image_sizes_reads_bmp_and_flags_unreadable_files(spark, tmp_path):
    header = struct.pack("<2sI4xIIiiHH24x", b"BM", 78, 54, 40, 4, 2, 1, 24)
    files = {
        "black 4+2.bmp": header + bytes(24),
        "empty.jpg": b"",
        "text.png": b"no picture",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    assert rows(decode_image_sizes(spark, str(tmp_path))) == [
        ("black 4+2.bmp", "ok", 2, 4),
        ("empty.jpg", "unreadable", None, None),
        ("text.png", "unreadable", None, None),
    ]


def test_batch_append_is_atomic_across_tables(spark, tmp_path):
    store = BatchedTables(spark, str(tmp_path))
    valid_df = spark.range(2)
    store.append(0, {"a": valid_df, "b": valid_df})
    with pytest.raises(Exception, match="stopped"):
        store.append(
            1, {"a": valid_df, "b": valid_df.where("raise_error('stopped') IS NULL")}
        )
    assert (store.next_batch, store.read("a").count()) == (1, 2)
    store.append(1, {"a": valid_df, "b": valid_df})
    assert store.read("a").count() == store.read("b").count() == 4


def test_upsert_keeps_latest_row_across_compactions(spark, tmp_path):
    store = BatchedTables(spark, str(tmp_path))
    expected = {}
    for batch in range(6):
        updates = {batch % 4: batch, 9: batch}
        expected |= updates
        df = create_local_df(spark, list(updates.items()), "k int, v int")
        store.upsert(batch, "t", df, ["k"], merge_every=2)
        assert rows(store.latest("t", ["k"])) == sorted(expected.items())
    assert store.read("t").count() == len(expected) + 2
    assert store.superseded("t") == [
        f"{tmp_path}/t/batch_id={batch}" for batch in (2, 3)
    ]


def make_stub_session(master: str, configured_dir: str | None, checkpoint_dirs: list):
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: next(iter(checkpoint_dirs), None),
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": configured_dir}
    )


def test_shared_root_requires_checkpoint_dir_on_cluster():
    checkpoint_dirs: list[str] = []
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_root(make_stub_session("yarn", None, checkpoint_dirs))
    assert (
        storage.get_shared_root(
            make_stub_session("yarn", "hdfs:///shared", checkpoint_dirs)
        )
        == "hdfs:///shared"
    )
    assert checkpoint_dirs == ["hdfs:///shared"]


def test_scratch_space_deletes_only_files_created_in_scope(spark, tmp_path):
    (tmp_path / "kept.txt").write_text("kept")
    existing_df = storage.materialize(spark.range(3))
    with storage.scratch_space(spark):
        scratch_dir = storage.new_scratch_dir(spark, parent=str(tmp_path))
        storage.write_json(spark, f"{scratch_dir}/note.json", {"é": 1})
        assert storage.read_json(spark, f"{scratch_dir}/note.json") == {"é": 1}
        [thread_df] = parallel_map(spark, storage.materialize, [existing_df])
    assert not storage.exists(spark, thread_df.inputFiles()[0])
    assert existing_df.count() == 3
    assert [path.name for path in tmp_path.iterdir()] == ["kept.txt"]


def test_read_csv_logs_malformed_number_counts(spark, tmp_path, caplog):
    (tmp_path / "t.csv").write_text("whole,real,word\n1.5,NA,x\n2,two,y\nx,,z\n")
    df = read_csv(spark, str(tmp_path / "t.csv"), {"whole": "bigint", "real": "double"})
    assert rows(df, "count(whole)", "count(real)") == [(1, 0)]
    assert "{'whole': 2, 'real': 1}" in caplog.text
