"""State queries, history queries and maintenance for loaded source-image tables.

Most functions here take a change log: image rows converted by `landfall.operators.logs.as_log`.
"""
