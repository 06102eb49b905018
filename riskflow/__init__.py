"""riskflow: a payment-risk medallion engine on Apache Spark.

Raw payment, merchant and user files land in bronze tables, are cleansed,
deduplicated and checked by named quality rules into curated (silver) tables
with a quarantine for rejects, and are aggregated into reversal-rate risk
KPIs, anomalies, a channel summary and a star schema (gold). Personal data is
masked on read, and the runs report on their own health from an event log.

Everything is written with DataFrame, Spark SQL and Structured Streaming
primitives, so Catalyst plans each job and the work scales with the cluster.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]
