"""Spark-native analytics for realtime vehicle-position telemetry.

The package turns GTFS-Realtime vehicle snapshots into typed reports, scores
each report for data trust, local fleet density and EV-charging viability,
and builds the fleet, traffic, feed-health and grid-demand tables around
them.  Every operator is a ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, so Catalyst plans, prunes and distributes the work.
"""

__version__ = "0.1.0"
