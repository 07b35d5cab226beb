"""Catalog tables that store the lake: history, keys, staging, quarantine and current state."""
