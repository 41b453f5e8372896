"""Text classifier that predicts a request's type from its description."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from opsloom.plans.intake.forms import REQUEST_TYPES, extract_form_fields

# Feature hashing keeps the model size fixed regardless of vocabulary size.
NUM_HASH_FEATURES = 2**16
SMOOTHING = 0.01


def get_requests_with_description(rows: DataFrame) -> DataFrame:
    """Return deduplicated rows that have a description. `stated_type` is null unless it is in `REQUEST_TYPES`."""
    stated_type = when(col("request_type").isin(REQUEST_TYPES), col("request_type"))
    return (
        extract_form_fields(rows, "description", "request_type")
        .where("description != ''")
        .select("row_id", "description", stated_type.alias("stated_type"))
        .distinct()
    )


def train_classifier(training_data: DataFrame) -> PipelineModel | None:
    """Fit a naive Bayes model on the rows labeled with a `stated_type`. Return None if there are none."""
    indexer = StringIndexer(
        inputCol="stated_type", outputCol="label", handleInvalid="skip"
    ).fit(training_data)
    if not indexer.labels:
        return None
    stages = [
        RegexTokenizer(
            inputCol="description",
            outputCol="words",
            pattern=r"[\p{L}\p{M}]+",
            gaps=False,
        ),
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=NUM_HASH_FEATURES,
            binary=True,
        ),
        NaiveBayes(smoothing=SMOOTHING, probabilityCol="", rawPredictionCol=""),
        IndexToString(
            inputCol="prediction", outputCol="predicted_type", labels=indexer.labels
        ),
    ]
    return Pipeline(stages=stages).fit(indexer.transform(training_data))


def predict_request_types(
    model: PipelineModel | None, requests: DataFrame
) -> DataFrame:
    """Add a `predicted_type` column based only on the description. It is null if `model` is None."""
    if model is None:
        return requests.withColumn("predicted_type", lit(None).cast("string"))
    return model.transform(requests).select(*requests.columns, "predicted_type")
