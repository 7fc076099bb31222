"""Demand and delay models, and their feature engineering."""
