"""Models trained on connectomes for subject-level scoring, prediction and clustering."""
