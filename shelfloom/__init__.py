"""Retail and supply-chain analytics on Spark.

``shelfloom.jobs`` lists every runnable job. The DataFrame transformations behind the jobs live in
``shelfloom.plans`` (reports and planning), ``shelfloom.ml`` (models) and ``shelfloom.streaming``
(incrementally updated tables).
"""

__version__ = "0.1.0"
