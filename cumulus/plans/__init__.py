"""Warehouse models and the jobs and reports built from them."""
