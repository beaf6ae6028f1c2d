"""A target table for incremental imports, in which each file is loaded exactly once.

The metadata tables ``files`` and ``set_aside`` are stored alongside the data. A load commits to them first and to the
data table last, all under one load number. Metadata left by an interrupted load is ignored, because its load number
is not a committed version of the data table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from partyframe.operators.joins import join_history
from partyframe.storage.tables import StoredTable

_IMPORT_KEY_COLUMNS = ["location", "file_bytes", "modified_at", "choice"]
_METADATA_SCHEMAS = {
    "files": "location string, file_bytes bigint, modified_at timestamp_ntz, choice string, load_no int",
    "set_aside": "path string, reason string, record string, load_no int",
}


class ImportTarget:
    """The ``rows`` table at a location. ``selection`` identifies what is read from each file; a new one reimports it."""

    def __init__(self, spark: SparkSession, location: str, selection: str = "") -> None:
        self.rows = StoredTable(spark, location, may_widen=True)
        self._choice = lit(selection)
        self._beside = {
            name: StoredTable(spark, location, name) for name in _METADATA_SCHEMAS
        }

    def pending(self, files: DataFrame) -> DataFrame:
        """Return the listed files that have not been imported with their current size and modification time."""
        keyed_df = files.withColumn("choice", self._choice)
        return join_history(
            keyed_df, self._committed("files"), _IMPORT_KEY_COLUMNS, "left_anti"
        ).select(*files.columns)

    def commit(
        self, files: DataFrame, df: DataFrame, rejected_df: DataFrame | None = None
    ) -> None:
        """Append the rows loaded from ``files``, and the ``path``, ``reason`` and ``record`` of any rejected ones."""
        load_no = 1 + max(
            [-1, *self.rows.versions(), *self._beside["files"].versions()]
        )
        metadata = {
            "files": files.withColumn("choice", self._choice).select(
                *_IMPORT_KEY_COLUMNS
            ),
            "set_aside": rejected_df,
        }
        for name, metadata_df in metadata.items():
            if metadata_df is not None:
                self._beside[name].append(
                    metadata_df.withColumn("load_no", lit(load_no)), load_no
                )
        self.rows.append(df, load_no)

    def set_aside(self) -> DataFrame:
        """Return the records that were rejected during import."""
        return self._committed("set_aside")

    def _committed(self, name: str) -> DataFrame:
        table = self._beside[name]
        uncommitted = sorted(set(table.versions()) - set(self.rows.versions()))
        return (
            table.read(or_empty=_METADATA_SCHEMAS[name])
            .filter(~col("load_no").isin(uncommitted))
            .drop("load_no")
        )
