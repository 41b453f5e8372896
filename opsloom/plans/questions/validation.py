"""Request body validation. A body must be `{"question": "<text>"}` with no other fields."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, isnull, row_number, when

from opsloom.functions.json_values import as_string
from opsloom.functions.text import normalize_case_and_whitespace
from opsloom.operators.documents import get_field, field_matches, parse_json_objects
from opsloom.operators.rows import compute_once


def validate_requests(requests: DataFrame) -> DataFrame:
    """Replace `body` with a `verdict` and, for valid requests, the `question`. Values are not trimmed or coerced."""
    verdict = (
        when(isnull("fields"), "not_an_object")
        .when(
            expr("size(fields) > int(map_contains_key(fields, 'question'))"),
            "unknown_field",
        )
        .when(field_matches("question", "eq", None), "missing")
        .when(isnull("text"), "not_a_string")
        .when(col("text") == "", "empty")
        .otherwise("valid")
    )
    parsed = compute_once(
        parse_json_objects(requests, "body"), text=as_string(get_field("question"))
    )
    return (
        compute_once(parsed, verdict=verdict)
        .withColumn("question", expr("if(verdict = 'valid', text, NULL)"))
        .drop("body", "fields", "text")
    )


def find_frequent_questions(requests: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` most frequent valid questions after normalizing case and whitespace."""
    sort_order = [desc("requests"), "question"]
    top_questions = (
        validate_requests(requests)
        .where("verdict = 'valid'")
        .groupBy(normalize_case_and_whitespace("question").alias("question"))
        .agg(
            count("*").alias("requests"), F.min("request_id").alias("first_request_id")
        )
        .where("question != ''")
        .orderBy(sort_order)
        .limit(top_n)
    )
    position = row_number().over(Window.orderBy(sort_order))
    return top_questions.select(
        "question", position.alias("position"), "requests", "first_request_id"
    )
