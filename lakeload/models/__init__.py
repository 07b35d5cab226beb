"""Derived tables and views: full builds, incremental builds, seeds and data tests."""
