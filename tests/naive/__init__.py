"""Brute-force reference implementations of the jobs in Python, pandas and NumPy, sharing no code with the library."""
