"""skein: analytics jobs expressed as Spark DataFrame plans.

The package is organised by role:

* ``skein.sources``   readers and writers for the raw inputs and saved results
* ``skein.functions`` column expressions (tokenizers, log fields, unit conversions)
* ``skein.operators`` DataFrame-to-DataFrame operators (counts, rankings, pairs,
  similarity, graph search, splits, models)
* ``skein.plans``     end-to-end jobs over a folder of Parquet tables
* ``skein.streaming`` Structured Streaming jobs over access logs

Every operator is lazy: it returns a DataFrame and leaves the action to the caller,
except the iterative graph search, model fitting and the jobs that save results.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
