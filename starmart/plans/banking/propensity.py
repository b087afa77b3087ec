"""Subscription propensity for call targeting: logistic regression trained on earlier batches."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    floor,
    greatest,
    lit,
    log,
    month,
    when,
    xxhash64,
    zeroifnull,
)

from starmart.functions.dates import date_literal
from starmart.functions.numbers import safe_divide, signed_log
from starmart.operators.conversion import conversion_counts
from starmart.operators.ordering import add_exclusive_prefix_sum
from starmart.plans.banking.cleaning import FALLBACK_DATE
from starmart.plans.banking.features import clean_with_loan_flags
from starmart.session import checkpoint, create_literal_df, make_unique_path
from starmart.sources.landing import in_latest_drop
from starmart.sources.store import store

# Feature hashing keeps the model size fixed regardless of category cardinality.
NUM_HASH_FEATURES = 1 << 12
# The L2 penalty is equivalent to a Gaussian prior with this variance on each coefficient.
PRIOR_VARIANCE = 0.1
SCORE_DECIMALS = 6


def score_latest_drop(raw_df: DataFrame, target: str) -> DataFrame:
    """Train on all earlier batches, then reload the saved model and score the latest batch.

    Each run saves its model to a new directory in `<target>/models` and overwrites the `scores`
    and `quality` tables.
    """
    is_latest = in_latest_drop(raw_df)
    model_path = make_unique_path(f"{target}/models")
    train_model(raw_df.filter(~is_latest)).save(model_path)
    model = LogisticRegressionModel.load(model_path)
    scores_df = store(score(model, raw_df.filter(is_latest)), f"{target}/scores")
    store(
        evaluate_scores(scores_df).withColumn("model_path", lit(model_path)),
        f"{target}/quality",
    )
    return scores_df


def train_model(raw_df: DataFrame) -> LogisticRegressionModel:
    """Fit the model on the contacts in `raw_df` that have a known outcome.

    Contacts with identical features and label are aggregated into one weighted example. The fit is
    unchanged, but each iteration scans only the distinct combinations instead of every contact.

    One featureless example per label acts as a uniform prior. It keeps the fit defined when only
    one class is present, and makes every score 0.5 when there is no labelled data.
    """
    label = col("subscribed").cast("double").alias("label")
    labelled_df = clean_with_loan_flags(raw_df).dropna(subset="subscribed")
    train_df = labelled_df.groupBy(_feature_tokens().alias("traits"), label).agg(
        count("*").alias("weight")
    )
    prior_rows = (
        {"traits": [], "label": label_value, "weight": 1} for label_value in (0.0, 1.0)
    )
    train_df = train_df.unionByName(
        create_literal_df(raw_df.sparkSession, prior_rows, train_df.schema)
    )
    train_df = checkpoint(_with_features(train_df).drop("traits"))
    total_weight = train_df.agg(F.sum("weight")).first()[0]
    estimator = LogisticRegression(
        regParam=1 / (PRIOR_VARIANCE * total_weight),
        standardization=False,
        maxIter=25,
        tol=1e-4,
        weightCol="weight",
    )
    return estimator.fit(train_df)


def score(model: LogisticRegressionModel, raw_df: DataFrame) -> DataFrame:
    """Return each contact's `row_id`, outcome (if known) and predicted subscription probability."""
    contacts_df = clean_with_loan_flags(raw_df).withColumn("traits", _feature_tokens())
    probability = F.round(vector_to_array("probability")[1], SCORE_DECIMALS).alias(
        "score"
    )
    return model.transform(_with_features(contacts_df)).select(
        "row_id", "subscribed", probability
    )


def evaluate_scores(scores_df: DataFrame) -> DataFrame:
    """Return one row with the count, conversion rate, ROC AUC and log loss of labelled contacts."""
    positives = col("total_subscribed")
    negatives = col("declined")
    histogram_df = scores_df.groupBy("score").agg(*conversion_counts())
    cumulative_df, total_negatives = add_exclusive_prefix_sum(
        histogram_df.withColumn("declined", col("answered") - positives),
        "score",
        "declined",
        "outscored",
    )
    epsilon = 10.0**-SCORE_DECIMALS
    log_p_pos, log_p_neg = (
        log(greatest(p, lit(epsilon))) for p in ("score", 1 - col("score"))
    )
    concordant_pairs = positives * (col("outscored") + negatives / 2)
    return cumulative_df.agg(
        zeroifnull(F.sum("answered")).alias("answered"),
        safe_divide(F.sum(positives), F.sum("answered")).alias("conversion_rate"),
        safe_divide(
            F.sum(concordant_pairs), F.sum(positives) * float(total_negatives)
        ).alias("auc"),
        safe_divide(
            -F.sum(positives * log_p_pos + negatives * log_p_neg), F.sum("answered")
        ).alias("log_loss"),
    )


def _with_features(df: DataFrame) -> DataFrame:
    hasher = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=NUM_HASH_FEATURES
    )
    return hasher.transform(df)


def _feature_tokens() -> Column:
    """Hash pre-call features into tokens, binning numeric ones to capture non-linear effects."""
    contact_date = col("contact_date")
    categorical_names = (
        "job marital education default contact poutcome has_home_loan has_personal_loan"
    )
    feature_exprs = {name: col(name) for name in categorical_names.split()} | {
        "age": floor(col("age") / 10),
        "balance": floor(signed_log(col("balance")) / 2),
        "month": when(contact_date != date_literal(FALLBACK_DATE), month(contact_date)),
        "campaign": floor(2 * signed_log(col("campaign"))),
        "previous": ceil(signed_log(col("previous"))),
        "pdays": floor(signed_log(col("pdays"))),
    }
    return array(*(xxhash64(lit(name), expr) for name, expr in feature_exprs.items()))
