"""Generate temporary column names so that operators never overwrite or drop an input column."""

from pyspark.sql import DataFrame


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a name that does not collide with any column of ``df``, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name
