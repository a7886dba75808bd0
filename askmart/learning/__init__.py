"""Prediction, forecasting, recommendation and segmentation models for question data."""
