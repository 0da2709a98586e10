"""lendwise: loan-application analytics on Spark.

Cleaning of raw filed records, profiling, feature derivation, reproducible
splits, MLlib approval models, batch scoring, model evaluation and data
quality / drift monitoring, all expressed as DataFrame operations.
"""

__version__ = "0.1.0"
