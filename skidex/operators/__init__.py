"""DataFrame-to-DataFrame operators of the catalog: ingest, sync, lookup and search."""
