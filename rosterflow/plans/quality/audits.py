"""Data quality audits for broken foreign keys, duplicate attributes, duplicate rows and late-arriving data."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit

from rosterflow.functions.text import parse_id
from rosterflow.functions.times import epoch_to_timestamp
from rosterflow.operators.joins import SideTable, attach_counts
from rosterflow.operators.running import OrderedGroups
from rosterflow.plans.subscriptions.posts import OWNER_KEY
from rosterflow.sinks.tables import publish_table
from rosterflow.sources.tables import primary_key, read_table, read_tables


class ForeignKey(NamedTuple):
    """A column or attribute key of `table` that references the primary key of `target`."""

    table: str
    field: str
    target: str
    is_attribute: bool = False

    @property
    def name(self) -> str:
        return f"{self.table}.{self.field}"


FOREIGN_KEYS = (
    ForeignKey("user_meta", "user_id", "users"),
    ForeignKey("login_log", "uid", "users"),
    ForeignKey("user_points", "user_id", "users"),
    ForeignKey("post_meta", OWNER_KEY, "users", is_attribute=True),
    ForeignKey("post_meta", "post_id", "posts"),
    ForeignKey("posts", "post_parent", "posts"),
    ForeignKey("order_items", "order_id", "posts"),
    ForeignKey("order_item_meta", "order_item_id", "order_items"),
    ForeignKey("user_points", "module_id", "point_rules"),
)

# Attribute table -> its entity ID column.
META_ENTITY_KEYS = {
    "user_meta": "user_id",
    "post_meta": "post_id",
    "order_item_meta": "order_item_id",
}


def _read_foreign_key_values(
    spark: SparkSession, source: str, fk: ForeignKey
) -> DataFrame:
    """Return each row's `row_key`, raw `text` (attributes only), referenced `target_id` and `unset` flag."""
    df = read_table(spark, source, fk.table).withColumn(
        "row_key", col(primary_key(fk.table))
    )
    if fk.is_attribute:
        df = df.filter(col("meta_key") == fk.field).withColumn(
            "target_id", parse_id("meta_value")
        )
        text_sql = "meta_value"
        unset_sql = "coalesce(meta_value, '') = '' OR target_id <=> 0"
    else:
        df = df.withColumn("target_id", col(fk.field))
        text_sql = "string(NULL)"
        unset_sql = "coalesce(target_id, 0) = 0"
    return df.selectExpr(
        "row_key", f"{text_sql} AS text", "target_id", f"{unset_sql} AS unset"
    )


def orphan_audit(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Count the unset, malformed, orphaned and resolved values of each foreign key, and publish the violations."""
    totals, violations = [], []
    for fk in FOREIGN_KEYS:
        fk_values = _read_foreign_key_values(spark, source, fk)
        targets = read_table(spark, source, fk.target).selectExpr(
            f"{primary_key(fk.target)} AS target_id"
        )
        totals.append(
            fk_values.selectExpr(
                f"'{fk.name}' AS link",
                "count(*) AS checked",
                "count_if(unset) AS unset",
            )
        )
        violations.append(
            fk_values.filter("NOT unset")
            .join(targets, "target_id", "left_anti")
            .withColumn("value", expr("coalesce(text, string(target_id))"))
            .withColumn(
                "reason", expr("IF(target_id IS NULL, 'malformed', 'orphaned')")
            )
            .select(lit(fk.name).alias("link"), "row_key", "value", "reason")
        )
    violation_counts = (
        publish_table(reduce(DataFrame.unionByName, violations), output)
        .groupBy("link")
        .agg(
            expr("count_if(reason = 'malformed') AS malformed"),
            expr("count_if(reason = 'orphaned') AS orphaned"),
        )
    )
    audit = attach_counts(
        reduce(DataFrame.unionByName, totals), violation_counts, "link"
    )
    return audit.withColumn("resolved", expr("checked - unset - malformed - orphaned"))


def repeated_meta_audit(spark: SparkSession, source: str) -> DataFrame:
    """List each entity's duplicate attribute keys, with the value that the site displays.

    Duplicates are detected on the keys alone; values can be long, so they are compared only for duplicate keys.
    """
    key_columns = ["table_name", "entity_id", "meta_key"]
    tables = (
        read_table(spark, source, table)
        .withColumnRenamed(id_col, "entity_id")
        .withColumn("table_name", lit(table))
        for table, id_col in META_ENTITY_KEYS.items()
    )
    attributes = reduce(DataFrame.unionByName, tables).filter("meta_key IS NOT NULL")
    duplicate_keys = SideTable.of(
        attributes.groupBy(*key_columns)
        .count()
        .filter("count > 1")
        .select(*key_columns)
    )
    return (
        attributes.join(duplicate_keys.for_join, key_columns, "left_semi")
        .groupBy(*key_columns, "meta_value")
        .agg(expr("count(*) AS copies"), expr("min(meta_id) AS meta_id"))
        .groupBy(*key_columns)
        .agg(
            expr("sum(copies) AS copies"),
            expr("count(*) AS distinct_values"),
            expr("min(meta_id) AS kept_meta_id"),
            expr("min_by(meta_value, meta_id) AS kept_value"),
        )
    )


def double_entry_audit(spark: SparkSession, source: str) -> DataFrame:
    """List duplicate login attempts and points transactions that differ only by ID."""

    def find_duplicates(table: str) -> DataFrame:
        df = read_table(spark, source, table)
        return (
            df.groupBy(*df.drop("id").columns)
            .agg(
                expr("min(id) AS first_id"),
                expr("max(id) AS last_id"),
                expr("count(*) AS copies"),
            )
            .filter("copies > 1")
            .select(lit(table).alias("table_name"), "first_id", "last_id", "copies")
        )

    return find_duplicates("login_log").unionByName(find_duplicates("user_points"))


def late_arrival_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count timestamped log rows by how many days they lag the latest event time among rows inserted before them.

    Use this to size the lookback window of a date-based export.
    """
    login_log, user_points = read_tables(spark, source, "login_log", "user_points")
    attempts = login_log.selectExpr(
        "'login_log' AS table_name", "id", "login_time AS time"
    )
    transactions = user_points.filter("transaction_date > 0").select(
        lit("user_points").alias("table_name"),
        "id",
        epoch_to_timestamp("transaction_date").alias("time"),
    )
    events = attempts.unionByName(transactions).filter("time IS NOT NULL")
    arrivals = (
        OrderedGroups.of(events, ["table_name"], ["id"])
        .preceding(maxima={"newest": col("time")})
        .rows
    )
    days_late = expr("greatest(datediff(newest, time), 0) AS days_late")
    return arrivals.groupBy("table_name", days_late).agg(count("*").alias("row_count"))
