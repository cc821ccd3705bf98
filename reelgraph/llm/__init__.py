"""Operators for preparing language-model training data, as Spark jobs.

Each module holds one operator over DataFrames; ``reelgraph.llm.jobs`` applies
them to whole tables of a folder. Intermediate tables go to the shared folder
named by ``spark.checkpoint.dir``, so that a lost executor costs no more than
the tasks it held.
"""
