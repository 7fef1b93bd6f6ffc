"""churnlens: customer-retention analytics on Spark.

The library turns raw invoice lines into a cleaned transaction table, builds
point-in-time customer snapshots with recency, frequency and spend features and
a churn label, ranks customers by churn risk (a percentile rule or a logistic
regression), measures those rankings (precision, lift, ROC AUC) and values
retention campaigns that can contact only a limited number of customers.

Subpackages:

* ``functions``  - column expressions (identifier parsing, value forms, days).
* ``sources``    - table readers, workbook decoding, partitioned storage.
* ``operators``  - DataFrame -> DataFrame building blocks.
* ``plans``      - end-to-end jobs that read a data folder and return a result.
* ``streaming``  - Structured Streaming versions of the landing jobs.
"""

__version__ = "0.3.1"
