"""Consumer-spending mart on Spark: bronze landing, silver cleaning, an
insert-only gold star schema, business queries, reports, data-quality jobs
and streaming ingest."""
