"""Column-to-Column building blocks (all JVM-side built-ins, no Python UDFs)."""
