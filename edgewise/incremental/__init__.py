"""Materialized results that are updated incrementally instead of fully recomputed."""
