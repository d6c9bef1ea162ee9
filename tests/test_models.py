"""Held-out quality of the learned models."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from cityblotter.functions.rules import LAW_CATEGORIES
from cityblotter.operators.learning import hashed_draw
from cityblotter.plans import models as M
from tests.conftest import data_dir


def test_arrest_model_ranks_held_out_incidents(spark):
    path = data_dir("sf0.01")
    scored = M.score_arrests(spark, path).where("held_out")
    auc = BinaryClassificationEvaluator(rawPredictionCol="arrest_probability", labelCol="label").evaluate(scored)
    assert auc >= 0.75
    out = M.predict_arrest(spark, path)
    assert out.count() == out.select("id").distinct().count()
    assert out.where((F.col("arrest_probability") < 0) | (F.col("arrest_probability") > 1)).count() == 0
    labelled_ids = M.labelled_incidents(spark, path).select("id").distinct().count()
    assert out.count() == labelled_ids


def test_draws_are_fine_enough_for_very_many_rows(spark):
    # 50,000 of a million million rows are one in twenty million.
    share = 50_000 / 10**12
    assert 10 <= spark.range(10**9).where(hashed_draw("id") < share).count() <= 100


def test_law_category_model_accuracy(spark):
    path = data_dir("sf0.01")
    model = M.fit_law_category_model(spark, path)
    held = M.law_category_training(spark, path).where("held_out")
    acc = model.transform(held).select(
        F.avg((F.col("predicted_label") == F.col("law_category")).cast("double"))
    ).first()[0]
    assert acc >= 0.9
    predicted = M.predict_law_category(spark, path)
    assert predicted.where(~F.col("predicted_law_cat_cd").isin(*LAW_CATEGORIES)).count() == 0
    assert predicted.where(F.upper("law_cat_cd").isin(*LAW_CATEGORIES)).count() == 0
