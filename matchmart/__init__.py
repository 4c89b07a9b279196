"""matchmart: esports match exports to a checked relational model, a star schema and KPIs.

Everything runs as Spark DataFrame plans built from ``pyspark.sql.functions``:

* ``matchmart.sources``   reading raw CSV exports and staged Parquet tables, publishing layers;
* ``matchmart.functions`` column expressions that clean ids, decimals, dates, booleans and names;
* ``matchmart.operators`` reusable reshaping, dimension, sequencing, graph and constraint operators;
* ``matchmart.plans``     the normalised (``rel``) and warehouse (``dwh``) tables, KPIs, checks,
  analytics and whole-layer builds;
* ``matchmart.streaming`` Structured Streaming ingest and continuously updated counts.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
