"""Prediction, segmentation and recommendation models.

Each predictor is trained on data before a cutoff and evaluated on data after it.
"""
