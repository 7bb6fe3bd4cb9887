"""DataFrame operators of the lake jobs."""
