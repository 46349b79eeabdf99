"""A paragraph classifier for license families: sparse multinomial logistic regression on word n-grams.

The model is fitted with Spark ML on a bounded sample. Its few non-zero weights are then inlined as literals in a column
expression, so scoring needs neither a Python UDF nor a shuffle.
"""

import json
from collections import defaultdict
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_max,
    array_position,
    array_union,
    avg,
    col,
    concat,
    element_at,
    exp,
    explode,
    from_json,
    get,
    isnotnull,
    lit,
    log,
    lower,
    percentile,
    pmod,
    regexp_extract_all,
    struct,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from hopledger.llm.columns import let, ngrams, coalesce_empty, with_struct_fields
from hopledger.llm.license_notices import UNKNOWN_FAMILY
from hopledger.sources.scratch import stage, temporary_tables

MAX_EXAMPLES = 10_000
HOLDOUT_MODULUS = 5
TEMPERATURES = tuple(2 ** (step / 2) for step in range(-6, 5))

# Spark map lookups are linear scans, so the weights are hash-partitioned into this many small maps.
NUM_WEIGHT_MAPS = 1024


def tokenize(text: Column) -> Column:
    """Split text into lowercase alphanumeric tokens, normalizing "licence" to "license"."""
    normalized = F.replace(lower(coalesce_empty(text)), lit("licenc"), lit("licens"))
    return regexp_extract_all(normalized, lit(r"[\p{L}\p{N}]+"), 0)


def extract_features(text: Column) -> Column:
    """Return the distinct unigrams and bigrams in the text."""
    return let(tokenize(text), lambda tokens: array_union(tokens, ngrams(tokens, 2)))


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Sample at most `limit` rows by content hash, so the result does not depend on partitioning."""
    row_hash = xxhash64(*df.columns)
    return (
        df.filter(pmod(row_hash, lit(max(df.count() // (2 * limit), 1))) == 0)
        .orderBy(row_hash)
        .limit(limit)
    )


@dataclass(frozen=True)
class LicenseModel:
    """A linear model with an intercept and n-gram weights for each of the `labels`. `weights` is keyed by map index.

    Scores are divided by `temperature`. A prediction with a probability below `threshold` is classified as unknown.
    """

    labels: list[str]
    intercepts: list[float]
    weights: dict[int, dict[str, list[float]]]
    temperature: float = 1.0
    threshold: float = 0.5

    def scores(self, text: Column) -> Column:
        """Return the linear score (logit) for each label."""
        weights_json = json.dumps(
            [self.weights.get(map_index) for map_index in range(NUM_WEIGHT_MAPS)]
        )
        weight_maps = from_json(lit(weights_json), "array<map<string,array<double>>>")

        def lookup_weights(feature: Column) -> Column:
            return try_element_at(weight_maps[_weight_map_index(feature)], feature)

        def extract_known_features(tokens: Column) -> Column:
            features = concat(tokens, ngrams(tokens, 2))
            return array_distinct(
                F.filter(features, lambda feature: lookup_weights(feature).isNotNull())
            )

        return aggregate(
            let(tokenize(text), extract_known_features),
            lit(self.intercepts).cast("array<double>"),
            lambda totals, feature: zip_with(
                totals, lookup_weights(feature), lambda total, weight: total + weight
            ),
        )

    def predict(self, text: Column) -> Column:
        """Return a struct of the predicted `family`, which may be unknown, and the top label's `probability`."""

        def apply_threshold(prediction: Column) -> Column:
            is_confident = prediction["probability"] >= self.threshold
            return prediction.withField(
                "family",
                when(is_confident, prediction["family"]).otherwise(UNKNOWN_FAMILY),
            )

        return let(let(self.scores(text), self._best), apply_threshold)

    def _best(self, scores: Column) -> Column:
        def build_prediction(max_score: Column) -> Column:
            family = element_at(
                lit(self.labels), array_position(scores, max_score).cast("int")
            )
            return struct(
                family.alias("family"),
                _softmax(max_score, scores, self.temperature).alias("probability"),
            )

        return let(array_max(scores), build_prediction)

    def calibrated(
        self, examples: DataFrame, false_positive_rate: float
    ) -> "LicenseModel":
        """Fit the temperature on held-out examples, and raise the threshold to meet `false_positive_rate` on unknowns."""
        scored = with_struct_fields(
            examples, struct(self.scores(col("text")).alias("scores"))
        )
        scored = stage(scored.select("label", "scores"))
        scores = col("scores")
        true_score = get(
            scores, array_position(lit(self.labels), col("label")).cast("int") - 1
        )
        losses = [
            avg(-log(_softmax(true_score, scores, temperature) + 1e-12))
            for temperature in TEMPERATURES
        ]
        losses = scored.agg(*losses).first()
        if losses[0] is None:
            return self
        model = replace(self, temperature=min(zip(losses, TEMPERATURES))[1])
        prediction = model._best(scores)
        positive_probability = when(
            prediction["family"] != UNKNOWN_FAMILY, prediction["probability"]
        ).otherwise(0.0)
        (cutoff,) = (
            scored.filter(col("label") == UNKNOWN_FAMILY)
            .agg(percentile(positive_probability, 1 - false_positive_rate))
            .first()
        )
        return replace(model, threshold=max(self.threshold, cutoff or 0.0))


def train_license_model(
    examples: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    false_positive_rate: float = 0.01,
) -> LicenseModel:
    """Fit a model on at most `max_examples` rows of `label` and `text`, holding out a fifth for calibration.

    Negative examples are labelled `UNKNOWN_FAMILY`. Rows with a null label are ignored, and duplicates are dropped.
    Every n-gram found in multiple examples of one label is a candidate feature; the L1 penalty selects among them.
    """
    with temporary_tables(examples.sparkSession):
        labelled = stage(
            examples.select("label", "text").filter(isnotnull("label")).distinct()
        )
        sample = stage(bounded_sample(labelled, max_examples))
        is_holdout = pmod(xxhash64("text"), lit(HOLDOUT_MODULUS)) == 0
        return _fit_model(sample.filter(~is_holdout)).calibrated(
            sample.filter(is_holdout), false_positive_rate
        )


def _fit_model(examples: DataFrame) -> LicenseModel:
    labels = sorted(row.label for row in examples.select("label").distinct().collect())
    if len(labels) < 2:
        raise ValueError("training needs examples of at least two labels")
    label_index = array_position(lit(labels), col("label")) - 1
    train_df = examples.select(
        label_index.cast("double").alias("label"),
        extract_features(col("text")).alias("grams"),
    )
    ngram_counts = (
        train_df.select("label", explode("grams").alias("gram"))
        .groupBy("label", "gram")
        .count()
    )
    frequent_ngrams = (
        ngram_counts.filter("count > 1")
        .select("gram", _weight_map_index(col("gram")))
        .distinct()
    )
    vocabulary = sorted(frequent_ngrams.collect())

    vectorizer = CountVectorizerModel.from_vocabulary(
        [ngram for ngram, _ in vocabulary], "grams", "features"
    )
    estimator = LogisticRegression(
        family="multinomial",
        regParam=2e-4,
        elasticNetParam=0.8,
        standardization=False,
        maxIter=40,
    )
    lr_model = estimator.fit(vectorizer.transform(train_df))
    weights = defaultdict(dict)
    for (ngram, map_index), coefficients in zip(
        vocabulary, lr_model.coefficientMatrix.toArray().T.round(2).tolist()
    ):
        if any(coefficients):
            weights[map_index][ngram] = coefficients
    return LicenseModel(
        labels, lr_model.interceptVector.toArray().round(2).tolist(), dict(weights)
    )


def _weight_map_index(feature: Column) -> Column:
    return F.hash(feature).bitwiseAND(NUM_WEIGHT_MAPS - 1)


def _softmax(score: Column, scores: Column, temperature: float) -> Column:
    return 1 / aggregate(
        scores, lit(0.0), lambda acc, x: acc + exp((x - score) / temperature)
    )
