"""reelindex: a film catalogue turned into nested, searchable documents on Spark.

The library folds relational catalogue tables into typed documents, keeps them
current with cursor-driven incremental syncs or Structured Streaming, loads them
through strict-schema idempotent upserts, and searches them with an
English/Russian analysis, fuzzy matching, BM25 ranking and facets - all as
DataFrame jobs.
"""

__all__ = ["schemas"]
