"""shoplens: customer analytics on Spark DataFrames.

Reviews (cleaning, lexicon sentiment, topics, rating reports), a lending
library (reports, constraint checks, table changes) and card-account churn
(distribution statistics, discriminant analysis, trees, tuning, ROC).
"""

__version__ = "0.1.0"
