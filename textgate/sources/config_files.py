"""Read and validate YAML or JSON config files from any file system that Spark supports."""

import json
import reprlib
from typing import Any

from pyspark.sql import SparkSession

from textgate.errors import ConfigurationError
from textgate.sources.tables import collect_configuration


def is_config_file(path: str) -> bool:
    """Return whether ``path`` points to a YAML or JSON file rather than Parquet data."""
    return path.endswith((".yaml", ".yml", ".json"))


def read_config_file(spark: SparkSession, path: str) -> dict:
    """Read and parse a single YAML or JSON config file."""
    files = collect_configuration(
        spark.read.text(path, wholetext=True), f"the lines of {path}"
    )
    if len(files) != 1:
        raise ConfigurationError(f"{path} must be one file that is not empty")
    if path.endswith(".json"):
        return json.loads(files[0].value)
    try:
        import yaml
    except ImportError as error:
        raise ImportError(
            "a YAML configuration needs PyYAML: install textgate[yaml], or use JSON"
        ) from error
    return yaml.safe_load(files[0].value)


def required(entry: Any, field: str) -> Any:
    """Return a required field of a config entry, raising ``ConfigurationError`` if it is missing or null."""
    if not isinstance(entry, dict) or entry.get(field) is None:
        raise ConfigurationError(f"{field!r} is missing from {reprlib.repr(entry)}")
    return entry[field]


def validate_string_list(value: object, description: str) -> list[str | None] | None:
    """``value`` if it is absent or a list of strings and nulls. A number is not a word, and one word is not a list."""
    if value is None or (
        isinstance(value, list) and all(isinstance(item, str | None) for item in value)
    ):
        return value
    raise ConfigurationError(
        f"{description} must be a list of strings, not {reprlib.repr(value)}"
    )
