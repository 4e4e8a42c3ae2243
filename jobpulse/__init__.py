"""jobpulse: job-market analytics on Spark.

Three families of jobs share this package:

* demand counters -- parse raw posting lines, fold them into running totals of
  openings by education, title, job class and city, with salary-band counts
  (batch and Structured Streaming);
* skill graph -- a weighted co-occurrence graph of the skills postings ask for,
  plus generic property-graph operators used on the member referral network;
* clustering and recommendation -- k-means over per-mille skill vectors of jobs
  and nearest-job recommendations for whole tables of candidate profiles.

Everything is expressed with DataFrames; see ``jobpulse.plans`` for end-to-end
jobs that read a folder of Parquet tables.
"""

__all__ = ["session"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run inside tasks (Arrow-batched pandas
# functions) are shipped by value, so Python workers need no copy of the
# package on their path.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
