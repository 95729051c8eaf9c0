"""Spark jobs for processing a restaurant chain's point-of-sale data."""

from tillwork.rules import ENGLISH, RUSSIAN, Rules
from tillwork.sources.database import Database

__all__ = ["ENGLISH", "RUSSIAN", "Database", "Rules"]
