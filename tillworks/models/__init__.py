"""Scoring, segmentation, forecasting and recommendation models trained on order history."""
