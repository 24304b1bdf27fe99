"""sitelens: site-selection analytics on Spark.

The package turns raw location tables (a café registry, a target chain's
stores, transit, bus stops, shops, regional statistics, land prices and
landmarks) into per-site features, profiles, personas, density districts
and positive-unlabeled suitability scores.  Every job takes and returns
Spark DataFrames, so the same code runs on a laptop and on a cluster.

Layout:
  sources/    readers with declared schemas, raw-file ingestion, geocoder replies
  functions/  column expressions (great-circle distance, key normalisation, stats)
  operators/  reusable DataFrame operators (grid join, nearest neighbours,
              ranking, metrics, connected components, grouped learners)
  plans/      the jobs themselves, one function per job taking (spark, root)
  streaming/  incremental jobs on Structured Streaming
"""

__version__ = "0.1.0"
