"""Display labels for workers and nodes."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, substring

SHORT_ID_LENGTH = 8


def worker_label(worker_id: Column, item: Column) -> Column:
    """Format the message ``Worker-<id> processed <item>``. Returns null if either input is null."""
    return concat(
        lit("Worker-"),
        worker_id.cast("string"),
        lit(" processed "),
        item.cast("string"),
    )


def short_id(node_id: Column, length: int = SHORT_ID_LENGTH) -> Column:
    """Truncate an id to its first ``length`` code points for display."""
    return substring(node_id, 1, length)
