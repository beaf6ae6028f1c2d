"""Constants and helpers shared by the predefined queries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode

# Use nonzero initial weights: without noise or labels, zero weights have zero gradients and are never updated.
WARM_START_WEIGHTS = (1.0, 2.0, 3.0, 4.0, 5.0)
# A fixed seed keeps query results reproducible.
SEED = 0


def explode_vector(
    df: DataFrame, vector_column: str, output_column: str | None = None
) -> DataFrame:
    """Explode a vector column into one row per element, indexed by ``pos``, preserving column order."""
    exploded = posexplode(vector_column).alias("pos", output_column or vector_column)
    return df.select(
        *(exploded if name == vector_column else name for name in df.columns)
    )
