"""Storage for JSON results, restart-safe Parquet tables and scratch data.

Existing paths are never overwritten, and only data created by the running application is deleted.
"""
