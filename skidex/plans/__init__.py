"""Multi-step jobs built from the operators: full refresh, start-up migration, caches."""
