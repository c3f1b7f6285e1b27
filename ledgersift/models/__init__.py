"""Alert models and unsupervised scores built on the feature tables."""
