"""Readers: raw feed tables, headed CSV files and catalog tables."""
