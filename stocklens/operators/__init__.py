"""DataFrame operators, independent of storage paths and composable with ``DataFrame.transform``."""
