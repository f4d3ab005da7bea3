"""rdfloom: RDF knowledge-graph loading, profiling, partitioning and querying on Spark.

Subpackages:

* ``sources``   -- N-Triples parsing, saved tables, the partitioned layout, CSV export
* ``functions`` -- column expressions over RDF terms
* ``operators`` -- DataFrame-in, DataFrame-out graph operators
* ``plans``     -- end-to-end jobs over a dataset folder
* ``streaming`` -- incremental ingest with Structured Streaming
"""
