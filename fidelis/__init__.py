"""fidelis: data-trust jobs on Spark.

Validates tables against quality rules, compares the same records across
systems, scores datasets on six trust dimensions, reconciles how systems
define governed metrics, and maintains the metric catalog, lineage and score
history behind those results. Every operator is a function from DataFrames to
a lazy DataFrame; no table is collected to the driver.
"""

__version__ = "0.6.0"
