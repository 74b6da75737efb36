"""stallwatch: request-timeout analytics on Spark.

Reads captured request events (XML payloads), keeps the aborted requests
(timeouts), drops those matching known-exception rules, stores them in a
partitioned history table and reports on that history: ranked offenders,
hour-of-day timelines, alerts, HTML report bodies and mail outbox rows.

Every operator is a DataFrame-to-DataFrame function built from Spark SQL
expressions, so Catalyst plans, prunes and distributes the work.
"""

__version__ = "0.1.0"
