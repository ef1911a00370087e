"""scorewatch: Spark-native life cycle of a card-fraud model.

The package turns raw card transactions into model features, reports fraud
rates, trains and compares classifiers, promotes a model only when it beats
the current champion, scores request tables and streams, and watches logged
predictions for drift with the Population Stability Index.  Around that core
it offers the service analytics the model lives with: request counters,
rates, latency quantiles and alarms, order validation and pricing, and the
replay of a task service's change log.

Every operator is a function from DataFrames to a DataFrame built from
Spark SQL expressions, so Catalyst plans the work and it runs on any cluster.
"""

from scorewatch.session import build_session, scratch_dir, use_utc

__all__ = ["build_session", "scratch_dir", "use_utc"]
