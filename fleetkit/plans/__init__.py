"""The jobs: pools, baseline and optimised routes, reports, spatial and telemetry analytics, vectors, documents, change merge, data quality and the daily batch."""
