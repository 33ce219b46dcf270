"""Exceptions for invalid job configuration or inputs. They are raised before any request is read."""


class ConfigurationError(ValueError):
    """A word list, policy, route or input is missing or invalid."""


class WordListError(ConfigurationError):
    """A word list is missing or invalid."""
