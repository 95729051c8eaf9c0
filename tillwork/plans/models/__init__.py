"""Forecasting, recommendation, scoring and segmentation. Models train only on orders dated before their cutoff."""
