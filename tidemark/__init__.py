"""tidemark: data-modeling and product-analytics jobs on Spark.

``tidemark.plans`` holds the jobs (one function per job taking a session and the folder of
raw tables); ``tidemark.operators``, ``tidemark.functions``, ``tidemark.sources`` and
``tidemark.streaming`` hold the reusable pieces they are built from.
"""
