"""repeatwise: repeat-purchase features, labels, feature tables and scoring as Spark jobs.

The package turns a shop's event log and event stream into point-in-time
training sets, fresh per-user serving features, expiry-aware feature tables,
a class-balanced random forest and batch or streaming scores. Every job is a
DataFrame plan; Python runs on executors only inside the stateful stream
processor.
"""

__all__ = ["config", "schemas"]
