"""Reports that join the school tables. Inputs may be loaded or raw and are not validated here."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from opsloom.operators.joins import with_child_count, join_null_safe


def build_enrollment_report(
    children: DataFrame, institutions: DataFrame, classes: DataFrame
) -> DataFrame:
    """Join each child to their class and their own institution, even if the class belongs to a different one."""
    return (
        children.join(institutions, "institution_id")
        .join(classes.drop("institution_id"), "class_id")
        .select(
            "first_name",
            "last_name",
            "age",
            "institution_name",
            "institution_type",
            "class_name",
            "direction",
        )
    )


def build_tuition_report(parents: DataFrame, children: DataFrame) -> DataFrame:
    """Return each parent with their child and tuition fee. A child with two parents appears twice."""
    return (
        parents.alias("parent")
        .join(children.alias("child"), "child_id")
        .selectExpr(
            "parent.first_name AS parent_first_name",
            "parent.last_name AS parent_last_name",
            "child.first_name AS child_first_name",
            "child.last_name AS child_last_name",
            "tuition_fee",
        )
    )


def child_counts(institutions: DataFrame, children: DataFrame) -> DataFrame:
    """Count children per institution. Institutions with the same name but different IDs are counted separately."""
    distinct_institutions = institutions.select(
        "institution_id", "institution_name", "address"
    ).distinct()
    return with_child_count(
        distinct_institutions, children, "institution_id", "children_count"
    ).drop("institution_id")


def build_family_report(
    children: DataFrame, institutions: DataFrame, parents: DataFrame
) -> DataFrame:
    """Return each parent with their child, the child's institution and the tuition fee."""
    return (
        children.alias("child")
        .join(institutions, "institution_id")
        .join(parents.alias("parent"), "child_id")
        .selectExpr(
            "child.first_name AS child_name",
            "child.last_name AS child_lastname",
            "institution_name",
            "parent.first_name AS parent_name",
            "tuition_fee",
        )
    )


def count_enrollments(
    children: DataFrame, institutions: DataFrame, classes: DataFrame
) -> DataFrame:
    """Count distinct children and institutions by institution type, direction and year of entry."""
    return (
        children.join(
            institutions.select("institution_id", "institution_type").distinct(),
            "institution_id",
        )
        .join(classes.select("class_id", "direction").distinct(), "class_id")
        .groupBy("institution_type", "direction", "year_of_entry")
        .agg(
            count_distinct("child_id").alias("children_count"),
            count_distinct("institution_id").alias("institution_count"),
        )
    )


def compute_tuition_totals(
    institutions: DataFrame, children: DataFrame, parents: DataFrame
) -> DataFrame:
    """Sum tuition per institution, using the maximum fee per child because both parents usually list the same fee."""
    fees = parents.groupBy("child_id").agg(F.max("tuition_fee").alias("fee"))
    totals = (
        join_null_safe(
            children.select("institution_id", "child_id").distinct(), fees, ["child_id"]
        )
        .groupBy("institution_id")
        .agg(
            count("*").alias("enrolled"),
            count("fee").alias("paying"),
            F.sum("fee").alias("fees"),
        )
    )
    return (
        institutions.select("institution_id")
        .distinct()
        .join(totals, "institution_id", "left")
        .selectExpr(
            "institution_id",
            "coalesce(enrolled, 0) AS children_count",
            "coalesce(paying, 0) AS children_with_fee",
            "CAST(coalesce(fees, 0) AS decimal(22,2)) AS total_fee",
        )
    )
