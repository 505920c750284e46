"""riskloom: customer credit-risk features, risk models and review analytics on Spark.

Everything is expressed with DataFrame / SQL operators and MLlib so that Catalyst
plans the work and it scales out with the cluster:

- ``sources``    readers that enforce the input contracts (transactions, reviews, requests)
- ``functions``  column expressions (strict ISO time parsing, tokenising, JSON checks)
- ``operators``  DataFrame -> DataFrame building blocks (features, preprocessing, RFM,
                 sampling, metrics, training, scoring, review analytics, review store)
- ``plans``      the named jobs, each a function of ``(spark, table_dir)``
- ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
