"""Readers that load tables and raw files into typed DataFrames."""
