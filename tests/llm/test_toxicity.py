"""Tests for the positive-unlabelled (PU) toxicity classifier. The toxic terms are synthetic."""

from __future__ import annotations

import shutil
import zlib

import numpy as np
import pandas as pd
import pytest

from loanloom.llm import jobs
from loanloom.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    minimise_risk,
    train_toxicity,
)
from tests.llm.support import (
    collect_by_id,
    documents,
    generate_text,
    make_dirty_documents,
)
from tests.support import compute_auc, rows


def rude(seed, words=60):
    return f"{generate_text(seed, words)} {'Zzyfool zzyfoolish ' * (1 + words // 100)}"


def test_predicts_held_out_labels_without_leakage(spark, given, tmp_path):
    labels = pd.read_parquet(f"{given}/labels.parquet")
    result_df = jobs.toxicity_scores(spark, given)
    held_out = result_df.toArrow().to_pandas().query("held_out").merge(labels)
    assert compute_auc(1 - held_out.toxic, held_out.score) >= 0.85
    positive_rates = held_out.groupby("toxic").predicted.mean()
    assert positive_rates[1] >= 0.7 and positive_rates[0] <= 0.02

    is_held_out = np.array(
        [zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in labels.doc_id], int
    )
    labels.assign(toxic=labels.toxic ^ is_held_out).to_parquet(
        tmp_path / "labels.parquet"
    )
    shutil.copy(f"{given}/documents.parquet", tmp_path)
    assert rows(jobs.toxicity_scores(spark, str(tmp_path))) == rows(result_df)


def test_detects_toxic_texts_in_unlabelled_data(spark, tmp_path):
    unlabelled_texts = [
        rude(i) if i % 3 == 0 else generate_text(i, 60) for i in range(300)
    ]
    toxic_df = documents(spark, map(rude, range(1_000, 1_040)))
    train_toxicity(toxic_df, documents(spark, unlabelled_texts), 1 / 3).save(
        str(tmp_path)
    )
    texts = [*unlabelled_texts, rude(1, 30_000), generate_text(1, 30_000), None]
    scored_df = ToxicityModel.load(str(tmp_path)).score(documents(spark, texts), 0.7)
    assert collect_by_id(scored_df, "predicted") == {
        i: int(i % 3 == 0) for i in range(len(texts))
    }


def test_non_negative_correction_bounds_non_toxic_risk():
    # Each toxic row has a unique feature, so the uncorrected risk would overfit down to -0.3.
    is_toxic = np.arange(100) < 20
    indices = np.arange(20)
    *weights, bias = minimise_risk(
        [indices, indices, np.ones(20)], is_toxic, 20, 0.3, TrainingConfig()
    )
    scores = 1 / (1 + np.exp(-bias - np.append(weights, np.zeros(80))))
    assert scores[~is_toxic].mean() - 0.3 * scores[is_toxic].mean() > -0.03


def test_handles_dirty_and_empty_input(spark):
    docs = make_dirty_documents(
        spark, "words", ["score", "predicted", "toxic", "terms"]
    )
    for toxic_df, unlabelled_df in (
        (docs.limit(0), docs),
        (docs.limit(0), docs.limit(0)),
        (docs, docs),
    ):
        model = train_toxicity(toxic_df, unlabelled_df, 0.25)
        assert (
            rows(model.score(docs), "round(score, 9)", "predicted") == [(0.25, 0)] * 4
        )
    assert model.score(docs).columns == docs.columns
    assert model.score(docs.limit(0)).isEmpty()
    with pytest.raises(ValueError, match="prior"):
        train_toxicity(docs, docs, 1.0)
