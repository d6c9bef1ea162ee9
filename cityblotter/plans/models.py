"""Learned predictions: arrest chance of incidents and offence level of complaints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityblotter.functions.calendar import stamp_12h_hour
from cityblotter.functions.rules import LAW_CATEGORIES
from cityblotter.functions.text import is_blank, upper_in
from cityblotter.operators.learning import (
    blank_as_value,
    field_tokens,
    fit_binary_classifier,
    fit_text_classifier,
    hashed_draw,
    held_out_by_key,
    positive_probability,
)
from cityblotter.operators.storage import stored
from cityblotter.plans import complaints as C
from cityblotter.plans.incidents import incidents

ARREST_SEED = 4242
# Bound of the labelled rows that the offence-level model learns from.
LAW_CATEGORY_TRAINING_ROWS = 50_000
LAW_CATEGORY_SEED = 1717
HELD_OUT_SHARE = 0.2
ARREST_FEATURES = ("primarytype", "locationdescription", "domestic", "district", "hour")
TEXT_FIELDS = (("ofns_desc", "o"), ("pd_desc", "p"), ("premises_desc", "m"))


def labelled_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents whose arrest is exactly 'True' or 'False', with model features,
    the label and whether the incident's id is held out from training."""
    rows = incidents(spark, data_dir).where(F.col("arrest").isin("True", "False"))
    return rows.select(
        "id",
        F.when(F.col("arrest") == F.lit("True"), 1.0).otherwise(0.0).alias("label"),
        blank_as_value("primarytype").alias("primarytype"),
        blank_as_value("locationdescription").alias("locationdescription"),
        blank_as_value("domestic").alias("domestic"),
        blank_as_value("district").alias("district"),
        blank_as_value(stamp_12h_hour("date_t").cast("string")).alias("hour"),
        held_out_by_key(F.col("id"), ARREST_SEED, int(HELD_OUT_SHARE * 100)).alias("held_out"),
    )


def score_arrests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled incident row with its arrest probability and label."""
    labelled = labelled_incidents(spark, data_dir)
    model = fit_binary_classifier(labelled.where(~F.col("held_out")), ARREST_FEATURES, "label")
    return positive_probability(model.transform(labelled), "arrest_probability")


def predict_arrest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrest probability for each distinct labelled incident id.

    About a fifth of the ids, chosen by a seeded hash, are held out of training;
    ``held_out`` marks them so the model can be judged on unseen incidents.
    """
    scored = score_arrests(spark, data_dir)
    return scored.groupBy("id").agg(
        F.max("arrest_probability").alias("arrest_probability"),
        F.max("held_out").alias("held_out"),
    )


def law_category_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully cleaned complaints with text tokens, upper-cased level and a
    held-out flag for about a fifth of the rows.

    The flag is a seeded hash of the whole row, so it is the same every time the
    plan is recomputed (model fitting reads its input many times), and exact
    copies of a row land on the same side of the split.
    """
    kept = C.full_complaints(spark, data_dir)
    return kept.select(
        F.upper("law_cat_cd").alias("law_category"),
        field_tokens(TEXT_FIELDS).alias("tokens"),
        held_out_by_key(F.struct(*kept.columns), LAW_CATEGORY_SEED, int(HELD_OUT_SHARE * 100)).alias("held_out"),
        hashed_draw(*kept.columns).alias("draw"),
    )


def fit_law_category_model(spark: SparkSession, data_dir: str):
    """The offence-level model, fitted on about ``LAW_CATEGORY_TRAINING_ROWS`` rows at most.

    They are stored once, since fitting reads them many times.
    """
    training = law_category_training(spark, data_dir).where(~F.col("held_out"))
    share = LAW_CATEGORY_TRAINING_ROWS / max(1, training.count())
    sample = stored(training.where(F.col("draw") < share).select("tokens", "law_category"), "training-rows")
    return fit_text_classifier(sample, "tokens", "law_category")


def predict_law_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """A predicted offence level for every complaint whose level is blank or invalid."""
    model = fit_law_category_model(spark, data_dir)
    raw = C.raw_complaints(spark, data_dir)
    unknown = raw.where(is_blank("law_cat_cd") | ~upper_in("law_cat_cd", LAW_CATEGORIES))
    scored = model.transform(unknown.withColumn("tokens", field_tokens(TEXT_FIELDS)))
    return scored.select("cmplnt_num", "law_cat_cd", F.col("predicted_label").alias("predicted_law_cat_cd"))
