"""Generic DataFrame operators: relational building blocks and quality checks."""

from cumulus.operators.relational import counted, dimension, latest_per_key, resolve_keys, unseen

__all__ = ["counted", "dimension", "latest_per_key", "resolve_keys", "unseen"]
