"""DataFrame transformations that make up a study pipeline."""
