"""Machine learning alternatives to the rule-based cleaning and analysis steps.

Each job trains on Spark, saves the artifacts needed for later inference, and returns its
predictions. Predictive jobs also save holdout metrics for the model and the rule-based baseline.
"""
