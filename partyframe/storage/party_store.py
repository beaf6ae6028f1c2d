"""Tables partitioned by party, so that one party's rows can be read or exported independently of the others."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from partyframe.storage.tables import StoredTable

_PARTITION_COLUMN = "party_folder"


def write_by_party(
    df: DataFrame, table: StoredTable, party_column: str = "party_id"
) -> DataFrame:
    """Overwrite ``table`` with ``df``, partitioned by party, and return the full stored table."""
    return table.replace(
        _rebalance_by_party(df, party_column), partition_by=[_PARTITION_COLUMN]
    ).drop(_PARTITION_COLUMN)


def append_by_party(
    df: DataFrame,
    table: StoredTable,
    version: int | None = None,
    party_column: str = "party_id",
) -> None:
    """Append ``df`` to ``table``, partitioned by party."""
    table.append(
        _rebalance_by_party(df, party_column), version, partition_by=[_PARTITION_COLUMN]
    )


def read_party(
    table: StoredTable, party_id: str | None, party_column: str = "party_id"
) -> DataFrame:
    """Read one party's rows, using partition pruning to open only that party's files."""
    target_id = lit(party_id).cast("string")
    return (
        table.read()
        .filter(
            (col(_PARTITION_COLUMN) == _folder_name(target_id))
            & col(party_column).eqNullSafe(target_id)
        )
        .drop(_PARTITION_COLUMN)
    )


def _rebalance_by_party(df: DataFrame, party_column: str) -> DataFrame:
    """Add the partition column and rebalance on it, so a small party gets one file and a large one spans many tasks."""
    return df.withColumn(_PARTITION_COLUMN, _folder_name(col(party_column))).hint(
        "rebalance", _PARTITION_COLUMN
    )


def _folder_name(party_id: Column) -> Column:
    """Hash the ID for partitioning: Spark conflates null and empty values, and some stores ignore case or cap length."""
    return xxhash64(party_id)
