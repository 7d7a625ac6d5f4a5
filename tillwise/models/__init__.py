"""Fitted models: cluster centres for segmentation and a random forest for churn."""
