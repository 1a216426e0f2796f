"""Scoring, segmentation and forecasting models, trained with Spark MLlib on features aggregated in Spark."""
