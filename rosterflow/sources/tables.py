"""Declared schemas and readers for the raw tables.

A source is a folder with one `<table>.parquet` per table, or a comma-separated list of such folders, for example a
database snapshot and the folder containing the email platform's tables.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from rosterflow.errors import InputError
from rosterflow.storage.files import HadoopPath

# Site database tables. The first column of each is its primary key.
SITE_TABLES = {
    "users": "id bigint, user_email string, user_login string, user_registered timestamp_ntz",
    "user_meta": "meta_id bigint, user_id bigint, meta_key string, meta_value string",
    "posts": (
        "id bigint, post_type string, post_status string, post_date timestamp_ntz, post_parent bigint, "
        "post_modified timestamp_ntz"
    ),
    "post_meta": "meta_id bigint, post_id bigint, meta_key string, meta_value string",
    "order_items": "order_item_id bigint, order_id bigint, order_item_type string",
    "order_item_meta": "meta_id bigint, order_item_id bigint, meta_key string, meta_value string",
    "login_log": "id bigint, uid bigint, user_login string, login_time timestamp_ntz, login_result int, ip string",
    "user_points": (
        "id bigint, user_id bigint, transaction_date bigint, user_points bigint, points_status string, "
        "points_flag string, module_id bigint"
    ),
    "point_rules": "id bigint, trigger_slug string, trigger_points bigint",
}

_PAGE_SCHEMA = (
    "resource string, resource_id string, page_no bigint, http_status int, body string"
)

# Email platform tables. These may contain duplicate rows.
EMAIL_TABLES = {
    "catalog_pages": _PAGE_SCHEMA,
    "feed_pages": _PAGE_SCHEMA,
    "email_events": "event_id string, metric_id string, profile_id string, ts timestamp_ntz, props string",
}

# Two additional logs and their labels from staff reviews. Required only by the models trained on those labels.
REVIEWED_TABLES = {
    "app_logins": SITE_TABLES["login_log"],
    "security_cases": "case_id bigint, user_id bigint, ip string, opened_at timestamp_ntz, outcome string",
    "partner_events": EMAIL_TABLES["email_events"],
    "profile_reviews": "review_id bigint, profile_id string, reviewed_at timestamp_ntz, verdict string",
}

SCHEMAS = SITE_TABLES | EMAIL_TABLES | REVIEWED_TABLES


def declared_schema(table: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[table])


def primary_key(table: str) -> str:
    return SITE_TABLES[table].split()[0]


def table_path(source: str, table: str) -> str:
    return f"{source}/{table}.parquet"


def source_folders(source: str) -> list[str]:
    return str(source).split(",")


def locate_table(spark: SparkSession, source: str, table: str) -> str:
    """Return the table's path in the first source folder that contains it, falling back to the last folder."""
    *candidate_paths, fallback_path = (
        table_path(folder, table) for folder in source_folders(source)
    )
    return next(
        (path for path in candidate_paths if HadoopPath(spark, path).exists()),
        fallback_path,
    )


def read_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    return read_with_schema(spark, source, table, SCHEMAS[table])


def read_with_schema(
    spark: SparkSession, source: str, table: str, schema: str
) -> DataFrame:
    """Read a table with a declared schema.

    Raises `InputError` if the first or last file is missing a column, which Spark would otherwise fill with nulls.
    """
    df = spark.read.schema(schema).parquet(locate_table(spark, source, table))
    files = df._jdf.inputFiles()
    for file in {files[0], files[len(files) - 1]} if len(files) else ():
        file_columns = {
            name.lower() for name in HadoopPath(spark, unquote(file)).parquet_columns()
        }
        for name in df.columns:
            if name not in file_columns and f"/{name}=" not in file.lower():
                raise InputError(f"{table} lacks the column {name}")
    return df


def read_tables(spark: SparkSession, source: str, *tables: str) -> list[DataFrame]:
    return [read_table(spark, source, table) for table in tables]


def stream_table(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read `table` as a stream of Parquet files arriving in `folder` or its subfolders."""
    reader = spark.readStream.schema(SCHEMAS[table])
    return reader.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    ).parquet(folder)


def enforce_declared_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns with lowercase names. Raises `InputError` on a missing column or type mismatch."""
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    expected_schema = declared_schema(table)
    for field in expected_schema:
        if field.name not in actual_types:
            raise InputError(f"{table} lacks the column {field.name}")
        if actual_types[field.name] != field.dataType:
            raise InputError(
                f"{table}.{field.name} is {actual_types[field.name].simpleString()}, not {field.dataType.simpleString()}"
            )
    return df.select(*(col(name).alias(name) for name in expected_schema.names))
