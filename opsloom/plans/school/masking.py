"""Pseudonymization of the school tables.

Keys, birth dates, ages and classes are preserved, so a masked copy still joins like the original but is not
anonymous. `compute_reidentification_risk` measures the remaining risk.
"""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, lit

from opsloom.functions.masks import pseudonymize, random_amount
from opsloom.operators.mutation import update_where
from opsloom.plans.school.tables import Tables

MIN_MASKED_FEE = Decimal("4000.00")
MAX_MASKED_FEE = Decimal("6000.00")


def mask_tables(tables: Tables, seed: int) -> Tables:
    """Return the tables with every name, address and fee masked."""
    masking_rules = {
        "institutions": {
            "institution_name": pseudonymize("Institution", "institution_id"),
            "address": pseudonymize("Address ", "institution_id"),
        },
        "classes": {},
        "children": {
            "first_name": lit("Child"),
            "last_name": pseudonymize("Anonymous", "child_id"),
        },
        "parents": {
            "first_name": pseudonymize("Parent", "parent_id"),
            "last_name": lit("Anonymous"),
            "tuition_fee": random_amount(
                MIN_MASKED_FEE, MAX_MASKED_FEE, "parent_id", seed
            ),
        },
    }
    return {name: update_where(df, masking_rules[name]) for name, df in tables.items()}


def collect_masked_columns(
    institutions: DataFrame, children: DataFrame, parents: DataFrame
) -> DataFrame:
    """Union the masked columns of all tables into one DataFrame for manual review."""
    null_fee = "CAST(NULL AS decimal(10,2))"
    return (
        children.selectExpr(
            "'children'", "child_id", "first_name", "last_name", null_fee
        )
        .union(
            parents.selectExpr(
                "'parents'", "parent_id", "first_name", "last_name", "tuition_fee"
            )
        )
        .union(
            institutions.selectExpr(
                "'institutions'",
                "institution_id",
                "institution_name",
                "address",
                null_fee,
            )
        )
        .toDF("table_name", "id", "first_text", "second_text", "tuition_fee")
    )


def compute_reidentification_risk(children: DataFrame) -> DataFrame:
    """Count, per institution, the children uniquely identified by their class and birth date."""
    peer_groups = children.groupBy("institution_id", "class_id", "birth_date").agg(
        count_distinct("child_id").alias("size")
    )
    return (
        peer_groups.groupBy("institution_id")
        .agg(
            count("*").alias("peer_groups"),
            F.sum("size").alias("children_count"),
            expr("count_if(size = 1) AS singled_out"),
        )
        .selectExpr("*", "singled_out / children_count AS singled_out_share")
    )
