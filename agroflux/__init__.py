"""agroflux: sensor telemetry on Spark.

Decodes raw broker records of the farm's three sensor feeds, validates them
with column expressions, enriches readings from the nested zone registry,
removes re-sent copies and computes event-time aggregates, on tables and on
Structured Streaming alike.
"""

__version__ = "0.1.0"
