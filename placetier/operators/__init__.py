"""DataFrame -> DataFrame steps; they compose with ``DataFrame.transform``."""
