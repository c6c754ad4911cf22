"""The web job, which flattens events into one table, and reports on tagging and visitors."""
