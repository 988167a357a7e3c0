"""Subscription-retention analytics on Spark.

Labels meal-plan subscription terms as renewed or cancelled, derives behavioural
features for a historical cohort or as of a date, fits a boosted-tree churn
classifier and reports which terms close to renewal are likely to cancel.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
