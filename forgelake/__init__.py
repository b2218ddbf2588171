"""forgelake: code-hosting data work on Apache Spark.

Loads paginated API responses and listing web pages into typed tables of
accounts, memberships, repositories, commits, tags, languages and activity;
keeps them current with insert-if-absent loads and Structured Streaming;
checks their keys and references; and builds the daily reports.  Every job
is a DataFrame plan, so it scales with the cluster that runs it.
"""

__version__ = "0.1.0"
