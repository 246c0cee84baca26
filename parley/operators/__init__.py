"""DataFrame -> DataFrame transforms of the transcript pipeline."""
