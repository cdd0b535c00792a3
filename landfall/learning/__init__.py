"""Models for forecasting arrivals, predicting stay lengths and imputing missing categories.

Every model is fitted from counts and sums aggregated in a single pass over the records.
"""
