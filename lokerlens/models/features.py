"""Feature extraction and the train/test split shared by the two predictive models."""

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column
from pyspark.sql.functions import array, col, concat, concat_ws, lit, transform, when

from lokerlens.functions import text

TRAIN, TEST, SCORE = "train", "test", "score"
TEST_SPLIT_MODULUS = 5

NUM_FEATURES = 1 << 16


def split(is_labelled: Column) -> Column:
    """Return 'score' if unlabelled; otherwise 'test' for every fifth ``row_id``, else 'train'."""
    is_held_out = col("row_id") % TEST_SPLIT_MODULUS == 0
    return (
        when(~is_labelled, SCORE)
        .when(is_held_out, TEST)
        .otherwise(TRAIN)
        .alias("split")
    )


def feature_tokens(**categories: Column) -> Column:
    """Combine a posting's title words, requirement words and ``categories`` into a token array.

    Every posting gets the constant token 'any=', so even a tiny training set has a feature.
    """
    cat_tokens = (
        concat_ws("=", lit(name), value.cast("string"))
        for name, value in categories.items()
    )
    title_words = transform(
        text.words(text.or_empty("job_title")), lambda word: concat(lit("title="), word)
    )
    requirement_words = text.words(text.or_empty("job_requirements"))
    return concat(
        array(lit("any="), *cat_tokens), title_words, requirement_words
    ).alias("traits")


def feature_hasher(n_features: int = NUM_FEATURES) -> HashingTF:
    """Return a transformer that hashes ``traits`` into binary features, needing no vocabulary."""
    return HashingTF(
        inputCol="traits", outputCol="features", binary=True, numFeatures=n_features
    )
