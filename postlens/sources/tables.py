"""Schemas and readers for the tables the jobs exchange.

Every table is Parquet, one folder or file per table name under a tables
directory. Reads go through ``spark.read.parquet`` so Catalyst prunes columns
and pushes filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

POSTS_DDL = (
    "id bigint, author string, author_link string, text string, date timestamp_ntz, "
    "likes bigint, comments bigint, shares bigint, theme string, followers bigint"
)
RAW_POSTS_DDL = (
    "run string, captured_at timestamp_ntz, position int, author string, author_link string, "
    "text string, date string, likes string, comments string, shares string, theme string"
)
AUTHORS_DDL = "author_link string, run string, followers bigint"
SEARCH_PAGES_DDL = "run string, theme string, captured_at timestamp_ntz, html string"
PROFILE_PAGES_DDL = "author_link string, captured_at timestamp_ntz, html string"
LEXICON_DDL = "word string, polarity double"

TABLE_SCHEMAS = {
    "posts": POSTS_DDL,
    "raw_posts": RAW_POSTS_DDL,
    "authors": AUTHORS_DDL,
    "search_pages": SEARCH_PAGES_DDL,
    "profile_pages": PROFILE_PAGES_DDL,
    "lexicon": LEXICON_DDL,
}

POST_COLUMNS = [f.strip().split(" ")[0] for f in POSTS_DDL.split(",")]
RAW_POST_COLUMNS = [f.strip().split(" ")[0] for f in RAW_POSTS_DDL.split(",")]


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name``: ``<dir>/<name>.parquet`` if present, else ``<dir>/<name>``."""
    with_suffix = os.path.join(tables_dir, f"{name}.parquet")
    if "://" in tables_dir or os.path.exists(with_suffix):
        return with_suffix
    return os.path.join(tables_dir, name)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table by name, projecting it onto its declared schema and column order."""
    df = spark.read.parquet(table_path(tables_dir, name))
    ddl = TABLE_SCHEMAS.get(name)
    if ddl is None:
        return df
    schema = StructType.fromDDL(ddl)
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
