"""ETL jobs that combine sources, table transformations and sinks to populate a warehouse."""
