"""Classify a company's strategy from its financial history."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    exp,
    lit,
    log,
    percentile,
    right,
    when,
)

from quarterbook.domain import COST_LEADERSHIP, DIFFERENTIATION, MARGINS, STRATEGIES
from quarterbook.functions.ratios import null_if_implausible
from quarterbook.operators.mart import filter_dated_rows
from quarterbook.sources.scratch import materialize

MIN_QUARTERS = 4
TEST_CIK_ENDINGS = ("0", "5")
RIDGE_PENALTY = 0.01
MIN_SPREAD = 0.001


def classify_strategies(mart: DataFrame, companies: DataFrame) -> DataFrame:
    """Predict each company's probability of a differentiation strategy using logistic regression on its margins.

    Labelled companies are split into ``train`` and ``test`` by CIK, so all share classes of a filer are in the
    same split. The model and the means used to impute missing features are fitted on the training set only.
    """
    features = _build_feature_aggregates()
    split = (
        when(~coalesce(col("strategy").isin(*STRATEGIES), lit(False)), "unlabelled")
        .when(right("cik", lit(1)).isin(*TEST_CIK_ENDINGS), "test")
        .otherwise("train")
    )
    is_train = col("split_name") == "train"
    quarter_count = count(null_if_implausible("gross_margin")).alias("quarters")
    examples = materialize(
        filter_dated_rows(mart)
        .repartition("company_id")
        .groupBy("company_id")
        .agg(quarter_count, *[expr.alias(name) for name, expr in features.items()])
        .filter(col("quarters") >= MIN_QUARTERS)
        .join(
            companies.select("company_id", "strategy", split.alias("split_name")),
            "company_id",
        )
        .withColumn(
            "label", when(is_train, (col("strategy") == DIFFERENTIATION).cast("double"))
        )
    )
    means = (
        examples.filter(is_train)
        .agg(*[avg(name).alias(name) for name in ("label", *features)])
        .first()
    )
    if means["label"] in (None, 0.0, 1.0):
        probability = lit(0.5 if means["label"] is None else means["label"])
    else:
        imputed = [coalesce(name, lit(means[name] or 0.0)) for name in features]
        train_df = examples.filter(is_train).select(
            "label", array_to_vector(array(*imputed)).alias("features")
        )
        model = LogisticRegression(regParam=RIDGE_PENALTY, tol=1e-4).fit(train_df)
        terms = [
            value * weight
            for value, weight in zip(
                imputed, model.coefficients.toArray().tolist(), strict=True
            )
        ]
        probability = 1 / (1 + exp(-sum(terms, model.intercept)))
    scored = examples.withColumn("probability", probability)
    prediction = when(col("probability") >= 0.5, DIFFERENTIATION).otherwise(
        COST_LEADERSHIP
    )
    return scored.select(
        "company_id",
        "split_name",
        prediction.alias("predicted_strategy"),
        "probability",
    )


def compute_test_accuracy(predictions: DataFrame, companies: DataFrame) -> DataFrame:
    """Return a single row with the number of test companies and the test set accuracy."""
    test_df = predictions.filter(col("split_name") == "test").join(
        companies, "company_id"
    )
    is_correct = (col("predicted_strategy") == col("strategy")).cast("double")
    return test_df.agg(
        count("*").alias("test_companies"), avg(is_correct).alias("accuracy")
    )


def _build_feature_aggregates() -> dict[str, Column]:
    """Build aggregates for each margin's median and log interquartile range, which are robust to misfiled quarters."""
    features = {}
    for name in MARGINS:
        quartiles = percentile(null_if_implausible(name), [0.25, 0.5, 0.75])
        features[f"{name}_level"] = quartiles[1]
        features[f"{name}_log_spread"] = log(quartiles[2] - quartiles[0] + MIN_SPREAD)
    return features
