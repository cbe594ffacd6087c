"""Naive Bayes classification of product categories from text and price.

Uses feature hashing, so the model has a fixed-size weight vector per category and no vocabulary.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.functions.dates import timestamp_literal
from stallbook.schemas import LOAD_TIME, TEXT

# Most hash buckets are empty, so the default smoothing of 1 would over-smooth small categories.
_SMOOTHING = 0.05


def _extract_terms() -> Column:
    """Return an array of prefixed name tokens, description tokens and a log2 price band."""

    def tokenize(column: str) -> Column:
        text = F.lower(F.coalesce(column, F.lit("")))
        return F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}]+"), 0)

    price_band = F.concat_ws(":", F.lit("price"), F.floor(F.log2("product_price")))
    name_tokens = F.transform(
        tokenize("product_name"), lambda word: F.concat(F.lit("name:"), word)
    )
    return F.concat(name_tokens, tokenize("product_description"), F.array(price_band))


def predict_categories(
    products: DataFrame, cutoff: date, num_features: int = 2**14
) -> DataFrame:
    """Train on labeled products loaded before ``cutoff`` and predict categories for the rest.

    Terms are hashed into ``num_features`` buckets; increase this for a larger vocabulary.
    """
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=num_features, binary=True
    )
    features_df = hashing_tf.transform(products.withColumn("terms", _extract_terms()))
    is_training_row = F.isnotnull("product_type") & (
        F.col(LOAD_TIME) < timestamp_literal(cutoff)
    )
    train_df = features_df.where(is_training_row)
    scoring_df = features_df.where(~is_training_row)

    if train_df.isEmpty():
        category = F.lit(None).cast(TEXT)
    else:
        indexer = StringIndexer(inputCol="product_type", outputCol="label").fit(
            train_df
        )
        model = NaiveBayes(smoothing=_SMOOTHING).fit(indexer.transform(train_df))
        scoring_df = model.transform(scoring_df)
        category = F.get(F.lit(indexer.labels), F.col("prediction").cast("int"))
    return scoring_df.select(
        "product_id",
        F.col("product_type").alias("stored_type"),
        category.alias("predicted_type"),
    )
