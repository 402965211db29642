"""DataFrame operators: reports, scoring, aggregates, vehicles, feed health."""
