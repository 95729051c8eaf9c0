"""Fraud detection: updates to billed orders and discount abuse."""
