"""hydrolens: Spark jobs for water and sanitation utility analytics.

The package turns raw utility exports (bills, production logs, zone service
reports, city finance, access surveys, national budgets) into cleaned tables
and the indicators a utility regulator or operator reads: revenue and
collection, non-revenue water, service quality, population access, customer
segments, forecasts, alerts and a searchable column catalog.

Layout:
    sources    declared schemas, readers, cleaning and quarantine of raw tables
    functions  column expressions shared by every job (title case, parsers, ratios)
    operators  DataFrame -> DataFrame building blocks, grouped by domain
    plans      end-to-end jobs taking (spark, root) that read the raw tables
    streaming  incremental jobs over arriving files (Structured Streaming)
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
