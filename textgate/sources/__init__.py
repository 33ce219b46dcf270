"""Readers for request logs, word lists, gateway configurations and test suites."""
