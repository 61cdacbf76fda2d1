"""Exposure-to-visit audience analytics on Spark.

Measures how many devices that saw an advertising campaign were later seen
at a project's physical places, with optional household reach, plus the
ingest, audit and reporting jobs around that question.  Every step is a
DataFrame function built from Spark's own operators.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming", "jobs"]
