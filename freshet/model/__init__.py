"""The water level forecasting model, with distributed training and inference on Spark."""
