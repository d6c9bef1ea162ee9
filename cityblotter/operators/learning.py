"""Models learned from the records with Spark ML.

Features are hashed (``FeatureHasher`` for categories, ``HashingTF`` for text
tokens), so no vocabulary is gathered on the driver and the feature width is
fixed whatever the data size.  Logistic regression trains by distributed
gradient aggregation over all training rows.  Held-out rows are picked by a
seeded hash or a seeded random draw inside the scan, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CATEGORY_FEATURES = 1 << 16
TEXT_FEATURES = 1 << 16


def held_out_by_key(key: Column, seed: int, percent: int = 20) -> Column:
    """A seeded pseudo-random choice of about ``percent``% of distinct keys.

    The choice depends only on the key, so every row of a key agrees.
    """
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(100)) < percent


def hashed_draw(*columns: str) -> Column:
    """A pseudo-random number from 0 to 1 that depends on the row's content only, fine enough for any number of rows."""
    return F.xxhash64(F.lit("draw"), *columns) / 2.0**64 + 0.5


def blank_as_value(c: str | Column, marker: str = "(blank)") -> Column:
    """Text with NULL and '' mapped to one explicit category value."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.isNull() | (col == F.lit("")), F.lit(marker)).otherwise(col.cast("string"))


def fit_binary_classifier(train: DataFrame, features: Sequence[str], label: str) -> PipelineModel:
    """Hashed one-hot categories into a regularised logistic regression."""
    hasher = FeatureHasher(
        inputCols=list(features), categoricalCols=list(features),
        outputCol="features", numFeatures=CATEGORY_FEATURES,
    )
    lr = LogisticRegression(featuresCol="features", labelCol=label, maxIter=100, regParam=1e-3)
    return Pipeline(stages=[hasher, lr]).fit(train)


def positive_probability(scored: DataFrame, name: str) -> DataFrame:
    return scored.withColumn(name, vector_to_array("probability")[1])


def _prefixer(prefix: str):
    """A one-argument lambda for ``transform`` that prepends ``prefix``."""
    return lambda w: F.concat(F.lit(prefix), w)


def field_tokens(columns: Sequence[tuple[str, str]]) -> Column:
    """Lower-cased word tokens of each text column, prefixed by a field tag,
    plus one token for each column's whole text."""
    parts = []
    for name, tag in columns:
        text = F.lower(F.coalesce(F.col(name), F.lit("")))
        words = F.filter(F.split(text, r"[^\p{L}\p{N}]+"), lambda w: w != F.lit(""))
        parts.append(F.transform(words, _prefixer(f"{tag}:")))
        parts.append(F.array(F.concat(F.lit(f"{tag}="), F.trim(text))))
    return F.concat(*parts)


def fit_text_classifier(train: DataFrame, tokens: str, label: str) -> PipelineModel:
    """Multinomial logistic regression over hashed token counts."""
    indexer = StringIndexer(inputCol=label, outputCol="label_index")
    tf = HashingTF(inputCol=tokens, outputCol="features", numFeatures=TEXT_FEATURES, binary=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label_index", family="multinomial",
                            maxIter=40, regParam=1e-4)
    model = Pipeline(stages=[indexer, tf, lr]).fit(train)
    labels = model.stages[0].labels
    decoder = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=labels)
    return PipelineModel(stages=[*model.stages, decoder])
