"""carefeed: a Spark-native nightly feed of nested case documents.

The library turns relational children's social-care records into one nested
JSON document per person, detects changes by fingerprint, keeps a versioned
state table, derives partial documents and deletion markers, batches records
for delivery and reconciles each record's outcome.  Every step is a DataFrame
transformation; the Spark driver only sequences reads and writes.

Layers:

* ``carefeed.sources``   -- declared table schemas, readers, the versioned state store.
* ``carefeed.functions`` -- column expressions (cleaning, reporting window, JSON helpers).
* ``carefeed.operators`` -- generic operators that know no column names of the domain.
* ``carefeed.plans``     -- the social-care specification composed from those operators.
* ``carefeed.streaming`` -- incremental application of delivery outcomes as logs arrive.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
