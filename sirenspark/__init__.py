"""sirenspark: per-city incident classification of short public posts on Spark.

The library reads labelled training files, a live status feed and a message
log, cleans the post text, trains one TF-IDF + multinomial Naive Bayes model
per city (all cities in the same Spark jobs), labels posts as crash, fire,
shooting or no incident, and keeps a de-duplicated search index of results.

Every operator is a function from DataFrames to a DataFrame built from Spark
SQL built-ins, so the same code serves batch jobs and Structured Streaming.

Packages:

* ``functions``  column expressions: text cleaning, tokens, hashing, ids.
* ``sources``    readers for the raw tables and the writers (sinks).
* ``operators``  DataFrame -> DataFrame steps (parsing, filters, model, index).
* ``plans``      whole jobs that read the input tables and chain operators.
* ``streaming``  Structured Streaming versions of the producer and classifier.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
