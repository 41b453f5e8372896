"""The constraints of a relational table as checks, because Parquet enforces none of them."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    concat_ws,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    rank,
    row_number,
    struct,
    when,
)

from opsloom.functions.clock import parse_strict_date
from opsloom.operators.joins import join_null_safe
from opsloom.operators.ordered import Ordering
from opsloom.operators.rows import split_by


@dataclass(frozen=True)
class ColumnSpec:
    """A column's stored type and the rules that its values must keep."""

    name: str
    type: str
    required: bool = True
    max_length: int | None = None
    allowed: Sequence[str] = ()
    # The table whose key this column holds.
    points_to: str | None = None

    def broken_rule(self) -> Column:
        """The rule that a raw value breaks (null, length, allowed_values, date or range), else null."""
        value = col(self.name)
        rule = when(isnull(value), "null" if self.required else expr("string(NULL)"))
        if self.max_length is not None:
            rule = rule.when(
                expr(f"length(`{self.name}`) > {self.max_length:d}"), "length"
            )
        if self.allowed:
            rule = rule.when(~value.isin(*self.allowed), "allowed_values")
        if self.type == "date":
            rule = rule.when(isnull(parse_strict_date(value.cast("string"))), "date")
        elif self.type != "string":
            rule = rule.when(
                expr(f"try_cast(`{self.name}` AS {self.type}) IS NULL"), "range"
            )
        return rule


@dataclass(frozen=True)
class TableSpec:
    """A table's columns, the first of which is its primary key."""

    name: str
    columns: Sequence[ColumnSpec]

    @property
    def key(self) -> str:
        """The name of the primary key."""
        return self.columns[0].name

    @property
    def names(self) -> list[str]:
        """The column names in order."""
        return [column.name for column in self.columns]

    @property
    def foreign_keys(self) -> list[ColumnSpec]:
        """The columns that point to another table."""
        return [column for column in self.columns if column.points_to]

    @property
    def ddl(self) -> str:
        """The stored schema."""
        return ", ".join(f"`{column.name}` {column.type}" for column in self.columns)

    def typed_columns(self) -> list[Column]:
        """The raw columns in their stored types."""
        return [
            expr(f"try_cast(`{c.name}` AS {c.type}) AS `{c.name}`")
            for c in self.columns
        ]


def check_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per value that breaks a rule: the row's `id`, the `column_name` and the `rule`."""
    rules = df.select(
        col(spec.key).alias("_id"),
        *(c.broken_rule().alias(c.name) for c in spec.columns),
    )
    cells = rules.unpivot("_id", spec.names, "column_name", "rule")
    return cells.where("rule IS NOT NULL").withColumnRenamed("_id", "id")


def check_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The keys that occur more than once, with their `row_count` and their number of distinct `versions`."""
    versions = df.groupBy(df.columns).agg(count("*").alias("_copies"))
    counts = versions.groupBy(*keys).agg(
        F.sum("_copies").alias("row_count"), count("*").alias("versions")
    )
    return counts.where("row_count > 1")


def check_references(
    child: DataFrame, column: str, parent: DataFrame, key: str
) -> DataFrame:
    """The rows of `child` whose non-null `column` is the `key` of no row of `parent`."""
    known = parent.select(col(key).alias(column)).distinct()
    return join_null_safe(child.where(isnotnull(column)), known, [column], "left_anti")


def validate_rows(
    raw: DataFrame,
    spec: TableSpec,
    parent_keys: Mapping[str, DataFrame],
    stored: DataFrame | None = None,
) -> DataFrame:
    """Decide for each distinct raw row whether it may be loaded.

    `parent_keys` gives, in its first column, the loaded keys of every table pointed to, each once;
    `stored` is what the table holds already. These columns are added:

    - `copies`: how often the row came.
    - `outcome`: `repeated_id` if a differing row, raw or stored, has the same key; else
      `bad_column`; else `orphan` if a foreign key names no loaded row; else `loaded`.
    - `detail`: the columns at fault, each with the rule that it breaks.
    - `is_stored`: whether the table has a row with this key.
    - `<foreign key>_<name>`: each further column of `parent_keys`, from the row that is pointed to.
    """
    rows = _deduplicate_rows(raw, spec)
    repeated = col("_clashes")
    is_stored = lit(False)
    if stored is not None:
        rows = rows.join(
            stored.select(spec.key, struct(spec.names).alias("_stored")),
            spec.key,
            "left",
        )
        repeated = repeated | (col("_stored") != struct(spec.typed_columns()))
        is_stored = isnotnull("_stored")

    dangling, fetched = [], []
    for column in spec.foreign_keys:
        found = f"_found_{column.name}"
        parent = parent_keys[column.points_to]
        known = parent.toDF(
            found, *(f"{column.name}_{name}" for name in parent.columns[1:])
        )
        fetched += known.columns[1:]
        rows = rows.join(known, expr(f"`{column.name}` = `{found}`"), "left")
        dangling.append(
            expr(f"if(`{found}` <=> `{column.name}`, NULL, '{column.name}: unknown')")
        )
    broken = concat_ws(
        ", ", *(concat(lit(f"{c.name}: "), c.broken_rule()) for c in spec.columns)
    )

    findings = [
        repeated.alias("_repeated"),
        broken.alias("_broken"),
        concat_ws(", ", *dangling).alias("_dangling"),
    ]
    return rows.select(
        *spec.names, "copies", is_stored.alias("is_stored"), *fetched, *findings
    ).selectExpr(
        "* EXCEPT (_repeated, _broken, _dangling)",
        """CASE WHEN _repeated THEN 'repeated_id' WHEN _broken != '' THEN 'bad_column'
                WHEN _dangling != '' THEN 'orphan' ELSE 'loaded' END AS outcome""",
        "if(_broken != '', _broken, _dangling) AS detail",
    )


def _deduplicate_rows(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Each distinct row with its `copies`, and with `_clashes` true if a differing row has the same key.

    A sample finds the keys that are too large for one task. It only chooses their route; both give the same rows.
    """
    keys = raw.select(spec.key, monotonically_increasing_id().alias("_row"))
    hot, ordinary = split_by(
        raw.select(spec.names), Ordering.fit(keys, [spec.key], ["_row"]).is_cut()
    )
    return _deduplicate_by_key(ordinary, spec).unionByName(
        _deduplicate_hot_keys(hot, spec)
    )


def _deduplicate_by_key(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Shuffles the rows once, and gives each key to one task."""
    in_order = Window.partitionBy(spec.key).orderBy(spec.names)
    whole_key = in_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Copies tie in this order, so they fill the places from their rank to the running count.
    places = raw.select(
        "*",
        row_number().over(in_order).alias("_place"),
        rank().over(in_order).alias("_first"),
        count("*").over(in_order).alias("_last"),
        count("*").over(whole_key).alias("_key_rows"),
    )
    rows = places.where("_place = _first").withColumn(
        "copies", expr("_last - _first + 1")
    )
    return rows.select(*spec.names, "copies", expr("copies < _key_rows AS _clashes"))


def _deduplicate_hot_keys(hot: DataFrame, spec: TableSpec) -> DataFrame:
    """Collapses copies before the shuffle, and spreads the versions of each hot key over tasks."""
    rows = hot.groupBy(spec.names).agg(count("*").alias("copies"))
    # Summing the copies makes both uses of `rows` the same plan, so that they share one shuffle.
    clashes = (
        rows.groupBy(spec.key)
        .agg(expr("sum(copies) > max(copies) AS _clashes"))
        .where("_clashes")
    )
    # One row per hot key: fewer than MAX_SLICES, whatever the size of the data.
    return join_null_safe(rows, broadcast(clashes), [spec.key])
