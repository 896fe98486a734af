"""The named jobs, each taking (spark, root, ...) and returning a DataFrame, with equivalent SQL beside the ones whose results it can state."""
