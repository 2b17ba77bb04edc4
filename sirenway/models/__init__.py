"""Response time regression, forecasting and clustering models.

Training publishes a model directory, and scoring reads only that directory and the new data.
"""
