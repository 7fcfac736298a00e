"""Feature engineering, classifiers and model evaluation, built on MLlib.

Only data whose size is bounded by the model is collected to the driver: ranges, category names,
weights, metrics, tree histograms and threshold samples. All per-user data stays
distributed.
"""
