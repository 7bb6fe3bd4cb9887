"""lakeshift: move, govern, report on and evolve a Parquet data lake with Spark.

The package is organised by layer:

* ``sources``   reading and writing lake tables, catalog registration, generators
* ``functions`` column expressions shared by the jobs (timestamps, masks, patterns)
* ``operators`` DataFrame transformations: reports, data quality, policy analysis,
  governed reads, permission migration, file sync and table evolution
* ``plans``     end-to-end jobs over a lake root, one per supported query
* ``streaming`` Structured Streaming versions of the jobs that run continuously

Everything is expressed with DataFrame and Spark SQL operators so that Catalyst plans
the work; Python runs on executors only where files are copied or hashed.
"""

__version__ = "0.1.0"
