"""Data quality jobs that detect and handle missing values, outliers and stuck sensors."""
