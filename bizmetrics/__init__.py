"""Business metrics for a food-delivery marketplace, built on Spark DataFrames.

Operators turn order lines, a meal catalogue and stock purchases into revenue, cost and
profit; user KPIs (registrations, active users, growth, retention, stickiness); unit
economics and distributions (ARPU, histograms, buckets, exact and approximate quartiles);
executive reports (ranked and pivoted tables, localised date labels); data-quality checks;
loaders for raw landed CSV lines; and streaming and incremental jobs that keep tables current.

Every operator is a lazy ``DataFrame -> DataFrame`` function written with Spark's own
expressions, so Catalyst plans it and it runs unchanged from a laptop to a large cluster.
"""

__version__ = "0.1.0"
