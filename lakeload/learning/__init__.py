"""Lightweight models for data lake operations: PII flag suggestions, volume forecasts and risk scores."""
