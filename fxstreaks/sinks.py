"""Writers: staged table replacement, dated CSV snapshots and CSV export.

Failure rules:

* A table's new rows are written to a folder of their own. Then the table is
  pointed at that folder, in one step, so readers always find a whole table. A
  failed load changes nothing, and of two loads at the same time the slower fails.
* A snapshot is swapped in when all its files are written, so a failure in the
  computation or in the write leaves the old one in place.  An empty result still
  writes a header.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from fxstreaks.schema import DATE, PAIR
from fxstreaks.session import checkpoint_root, work_path

# CSV dialect for exports: doubled quotes, text kept exactly (no trimming),
# nulls as empty fields and empty strings as "".
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}
# Reading maps a quoted empty field to a private-use marker first, because the
# reader would otherwise turn it into null like an unquoted empty field.
EMPTY_MARKER = "\ue000"
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": EMPTY_MARKER,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "mode": "FAILFAST",
    # Texts may hold line breaks, so one task reads each file; FILE_ROWS bounds it.
    "multiLine": "true",
}
FILE_ROWS = 2_000_000


def work_database(spark: SparkSession, name: str = "fxstreaks_work") -> str:
    """Create a database stored under the shared folder and return its name."""
    db = f"{name}_{uuid.uuid4().hex[:10]}"
    location = work_path(spark, db)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{location}'")
    return db


def create_tables(spark: SparkSession, database: str | None = None) -> list[str]:
    """Create the rate and currency tables from their schemas when missing.

    The declared NOT NULL, UNIQUE and length rules are checked by the
    operators in ``fxstreaks.operators.checks``, since Parquet tables do not
    enforce them.
    """
    from fxstreaks.schema import CURRENCY_METADATA, EXCHANGE_RATES, METADATA_SCHEMA, RATES_SCHEMA

    names = []
    for name, schema in ((CURRENCY_METADATA, METADATA_SCHEMA), (EXCHANGE_RATES, RATES_SCHEMA)):
        table = f"{database}.{name}" if database else name
        columns = ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in schema)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet")
        names.append(table)
    return names


class ConcurrentReplacement(RuntimeError):
    """Raised when another load replaced a table while this one was writing."""


def _table_folder(spark: SparkSession, table: str) -> str | None:
    """The folder that a catalog table points at; None if there is no such table."""
    if not spark.catalog.tableExists(table):
        return None
    return spark.sql(f"DESCRIBE EXTENDED {table}").where("col_name = 'Location'").first()["data_type"]


def replace_table(spark: SparkSession, df: DataFrame, table: str, buckets: int = 0) -> DataFrame:
    """Replace a catalog table's rows with ``df``, which may read that table; return the new table.

    With ``buckets`` a rate table is stored in so many buckets by pair, each in date
    order, and the series jobs then need no shuffle on the pair. An existing table
    keeps its columns and buckets; to change them, drop it first.

    Folders of replaced rows stay for their readers until somebody clears them.
    """
    before = _table_folder(spark, table)
    columns = lambda schema: [(field.name, field.dataType) for field in schema]
    if before is not None and columns(spark.table(table).schema) != columns(df.schema):
        raise ValueError(f"{table} has other columns than the new rows")
    database, _, name = table.rpartition(".")
    version = uuid.uuid4().hex
    folder = f"{spark.catalog.getDatabase(database or spark.catalog.currentDatabase()).locationUri.rstrip('/')}/{name}-versions/{version}"
    staging = f"{table}__{version}"
    writer = df.write.format("parquet").option("path", folder)
    if buckets:
        writer = writer.bucketBy(buckets, *PAIR).sortBy(*PAIR, DATE)
    writer.saveAsTable(staging)
    try:
        if _table_folder(spark, table) != before:
            raise ConcurrentReplacement(f"{table} was replaced by another load")
        if before is None:
            spark.sql(f"ALTER TABLE {staging} RENAME TO {table}")
        else:
            if _buckets(spark, table) != _buckets(spark, staging):
                raise ValueError(f"{table} is stored in other buckets than the new rows")
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {staging}")  # the name only: its folder belongs to the table now
    return spark.table(table)


def _buckets(spark: SparkSession, table: str) -> list[tuple[str, str]]:
    described = spark.sql(f"DESCRIBE EXTENDED {table}").where("col_name IN ('Num Buckets', 'Bucket Columns', 'Sort Columns')")
    return sorted((row["col_name"], row["data_type"]) for row in described.collect())


def copy_table(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    """Store ``df`` as a new catalog table (used to seed a table from files)."""
    df.write.mode("errorifexists").format("parquet").saveAsTable(table)
    return spark.table(table)


def write_csv(df: DataFrame, path: str, single_file: bool = False, mode: str = "overwrite") -> None:
    """Headered CSV in the export dialect; ``single_file`` keeps one ordered file."""
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).options(**CSV_WRITE_OPTIONS).option("maxRecordsPerFile", FILE_ROWS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV written by ``write_csv``: empty fields are null, ``""`` is an empty string."""
    df = spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)
    return df.select(
        *[
            F.when(F.col(f.name) == EMPTY_MARKER, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, StringType)
            else F.col(f.name)
            for f in df.schema
        ]
    )


def snapshot_path(root: str, report_date) -> str:
    return f"{root.rstrip('/')}/report_date={report_date}"


def publish_snapshot(df: DataFrame, root: str, report_date) -> str:
    """Publish ``df`` as the CSV snapshot of ``report_date``, replacing a same-date one.

    The file keeps the order of ``df``. Snapshots of other dates are untouched.
    """
    checkpoint_root(df.sparkSession)
    result = df.checkpoint(eager=True)
    path = snapshot_path(root, report_date)
    if result.isEmpty():
        write_csv(result, path, single_file=True)
    else:
        _swap_in(result.coalesce(1).withColumn("report_date", F.lit(str(report_date))), root, "report_date")
    return path


def _swap_in(df: DataFrame, root: str, partition: str) -> None:
    """Replace the CSV folders of the ``partition`` values in ``df`` once all files are written."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").options(**CSV_WRITE_OPTIONS).option(
        "maxRecordsPerFile", FILE_ROWS
    ).partitionBy(partition).csv(root)


def publish_partitioned(df: DataFrame, root: str, partition: str = "report_date") -> None:
    """Write one CSV snapshot folder per value of ``partition``; other values keep theirs."""
    _swap_in(df.repartition(partition), root, partition)


def export_ordered_csv(df: DataFrame, path: str, order: list) -> None:
    """Headered CSV whose part files, read in name order, give ``order``.

    The global sort range-partitions the rows, so the export runs in parallel
    and file names follow the order.
    """
    write_csv(df.orderBy(*order), path)


def file_names(spark: SparkSession, path: str) -> list[str]:
    """Data files under ``path`` in name order (via the Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(conf)
    statuses = fs.listStatus(hpath)
    names = [s.getPath().toString() for s in statuses if s.isFile()]
    return sorted(n for n in names if not n.rsplit("/", 1)[-1].startswith(("_", ".")))

