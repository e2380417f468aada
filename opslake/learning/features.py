"""Encode incidents as sparse feature vectors."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslake.functions.text import words

# Feature hashing keeps the model size independent of the vocabulary and handles unseen words.
NUM_FEATURES = 1 << 14


def terms(categories: Mapping[str, Column | str]) -> Column:
    """Return the title and description tokens plus a ``name=value`` term for each category."""
    category_terms = (
        F.concat_ws("=", F.lit(name), value) for name, value in categories.items()
    )
    return F.concat(words("title", "description"), F.array(*category_terms)).alias(
        "terms"
    )


def with_features(df: DataFrame) -> DataFrame:
    """Hash each row's ``terms`` into a binary ``features`` vector."""
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=NUM_FEATURES, binary=True
    )
    return hashing_tf.transform(df)
