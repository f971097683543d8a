"""Models of fares, cancellations, demand and drivers.

Each predictive model trains on data before a cutoff and returns predictions for the period after it,
alongside the actual outcomes, so that accuracy can be evaluated directly from the output.
"""
