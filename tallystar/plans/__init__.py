"""Jobs composed from the operators: facts, dimensions, ingest, reports, refresh."""
