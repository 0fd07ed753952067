"""DataFrame transformations that compose with ``DataFrame.transform`` and do not read from file paths."""
