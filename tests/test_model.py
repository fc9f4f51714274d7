"""Models: valid probabilities, exact reload, profile checks, and quality on held-out rows."""

import os
import pickle
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from windfleet.operators.evaluation import balanced_weights, classification_report, confusion_matrix
from windfleet.plans import runs
from windfleet.plans.jobs import feature_importance_table, train_and_evaluate


@pytest.fixture(scope="module")
def labelled(spark, sf001):
    return spark.read.parquet(os.path.join(sf001, "labelled_readings.parquet"))


def _macro_recall(pred):
    report = {r.row_name: r for r in classification_report(confusion_matrix(pred)).collect()}
    return report["macro avg"].recall


def test_balanced_weights_laws(labelled):
    train = labelled.where("split = 'train'")
    w = balanced_weights(train)
    n = train.count()
    k = train.select("Maintenance_Label").distinct().count()
    per_class = w.groupBy("Maintenance_Label").agg(F.sum("weight").alias("s")).collect()
    for r in per_class:
        assert r.s == pytest.approx(n / k)
    assert w.agg(F.sum("weight")).first()[0] == pytest.approx(n)
