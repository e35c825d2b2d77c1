"""skidex: a Spark engine for building, syncing and searching catalogs of ski-map features.

A feature is one GeoJSON object (ski area, lift, run or spot).  The library reads feature
collections into DataFrames, validates them, derives search text and a size rank, keeps a
catalog snapshot in step with batch or streaming imports, resolves own and external ids in
bulk and answers whole tables of search requests with ranked top-k results.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs"]
