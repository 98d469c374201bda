"""Offerloom: Apache Spark pipelines that turn saved retail search pages into personalised offer feeds."""

__version__ = "0.1.0"
