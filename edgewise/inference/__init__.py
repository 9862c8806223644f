"""Inference beyond a single least squares fit: resampling, robust and multi-site models, and imputation."""
