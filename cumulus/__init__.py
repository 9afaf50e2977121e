"""cumulus: a Spark weather warehouse.

Raw weather lookups are flattened into landing rows, cleaned and de-duplicated
per location and hour, and loaded into a star schema of location, condition and
hour dimensions with a snapshot fact and an append-only history, with
declarative data-quality rules and reporting queries on top.
"""

__version__ = "0.1.0"
