"""Publish and read tables registered in the Spark catalog as ``database.table``."""

import re

from pyspark.sql import DataFrame, SparkSession

from partyframe.errors import TableNotFoundError
from partyframe.storage import filesystem
from partyframe.storage.tables import StoredTable


def publish_table(df: DataFrame, name: str, warehouse_dir: str) -> None:
    """Write ``df`` under ``warehouse_dir``, then create the external table or update its location.

    Readers see the old data until the write completes. The table is briefly unavailable only when the schema changes.
    Managed tables are rejected because replacing one would delete files this function does not own.
    """
    spark = df.sparkSession
    if not re.fullmatch(r"\w+\.\w+", name, re.ASCII):
        raise ValueError(f"a table name has the form database.table, unlike {name!r}")
    if (
        spark.catalog.tableExists(name)
        and spark.catalog.getTable(name).tableType != "EXTERNAL"
    ):
        raise ValueError(
            f"{name} exists and is not an external table; drop it or choose another name"
        )

    database, table = name.split(".")
    database_dir = filesystem.qualify(spark, filesystem.join(warehouse_dir, database))
    stored_table = StoredTable(spark, database_dir, table)
    stored_table.replace(df)
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {{folder}}",
        folder=database_dir,
    )
    if spark.catalog.tableExists(name) and spark.table(name).dtypes == df.dtypes:
        spark.sql(
            f"ALTER TABLE `{database}`.`{table}` SET LOCATION {{folder}}",
            folder=stored_table.folders()[0],
        )
    else:
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{table}`")
        spark.catalog.createTable(name, stored_table.folders()[0], "parquet", df.schema)


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table by name."""
    if not spark.catalog.tableExists(name):
        raise TableNotFoundError(f"the catalog has no table named {name}")
    return spark.read.table(name)
