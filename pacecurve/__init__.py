"""pacecurve: progress and trend reporting over cumulative time series, on Spark.

The library turns two kinds of feeds into a published report:

* a long progress feed (one row per entity and day with coverage shares),
  from which each entity's recent pace and the weeks left to a target follow;
* wide count feeds (one row per province, one column per day of running
  totals), which are unpivoted, rolled up to entities, aligned on each
  series' onset and turned into weekly curves.

Every operator is a plain function from DataFrames to a DataFrame built from
built-in Spark expressions, so Catalyst plans, prunes and pushes down the
whole job.  ``pacecurve.plans`` holds the ready-made jobs over stored tables,
``pacecurve.streaming`` the incremental variants.
"""

__version__ = "0.1.0"
