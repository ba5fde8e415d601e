"""clickpulse: product analytics on Spark.

Turns a raw, landed clickstream into clean Silver events and Gold metric
tables: cohort retention, active users and stickiness, 2FA failure rates,
sessions and funnels, data-quality reports, release comparisons and KPI
guardrails. Every metric is a lazy DataFrame transformation built from
Spark's own expressions, so Catalyst plans it and executors run it.
"""

__version__ = "0.1.0"
