"""Simple back-office extracts that expose the intermediate data behind the reports."""
