"""Machine learning models for forecasting, estimation, match classification and market segmentation.

Each fitted model is stored as one or two data lake tables. Each module provides a function to fit
and persist the model, a function to score rows using the stored tables, and a job that runs both
and reports evaluation metrics.
"""
