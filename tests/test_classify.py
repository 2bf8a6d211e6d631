"""Classifiers: held-out accuracy, one prediction per row, reusable saved model."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.ml import PipelineModel

from stormlens.plans import classify as C
from stormlens.schema import ADVICE_LABELS, DAMAGE_LABELS
from stormlens.sources import read_table


@pytest.mark.parametrize(
    "table,label,labels,fn",
    [("damage_reports", "damage_type", DAMAGE_LABELS, C.damage_type_classifier),
     ("advice_reports", "advice_type", ADVICE_LABELS, C.advice_type_classifier)],
)
def test_holdout_accuracy_and_saved_model(spark, sf001, table, label, labels, fn):
    reports = read_table(spark, sf001, table)
    path = os.path.join(tempfile.mkdtemp(prefix="model-", dir="/tmp"), "model")
    out = fn(reports, path).toPandas()
    expected_rows = reports.count() if table == "damage_reports" else reports.where("tweet IS NOT NULL").count()
    assert len(out) == expected_rows
    assert out["predicted_type"].isin(labels).all()
    assert (out["holdout"] == (out["unit_id"] % 5 == 0)).all()
    held = out[out["holdout"] & out[label].isin(labels)]
    accuracy = (held[label] == held["predicted_type"]).mean()
    majority = held[label].value_counts(normalize=True).max()
    assert accuracy >= 0.70 and accuracy >= majority + 0.25
    reloaded = PipelineModel.load(path)
    again = C.predict_labels(reloaded, reports.limit(50), label).toPandas()
    assert again["predicted_type"].isin(labels).all()
