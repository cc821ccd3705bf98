"""reelgraph: Spark jobs for a movie-rating service and its follower graph.

Modules:

* ``reelgraph.sources``: typed tables, raw text line loaders and text/table sinks.
* ``reelgraph.functions``: column expressions (parsing, labels, rounding, formatting).
* ``reelgraph.operators``: relational and graph operators over DataFrames.
* ``reelgraph.plans``: the end-to-end rating, catalogue, graph, report and model jobs.
* ``reelgraph.streaming``: Structured Streaming versions of the feed jobs.
* ``reelgraph.jobs``: every job as ``job(spark, folder) -> DataFrame`` over a folder of tables.
"""

__version__ = "0.1.0"
