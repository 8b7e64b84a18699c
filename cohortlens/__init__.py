"""cohortlens: credit-card cohort risk analytics on Spark.

The library cleans monthly account records, enriches them with user
attributes, scores them (partner scores or MLlib models), measures score
quality per cohort and computes profit what-ifs for incentive policies and
cohort mixes.  Every operator is a function from DataFrames to a DataFrame;
jobs in ``cohortlens.plans`` wire them to the stored tables.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
