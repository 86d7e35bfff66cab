"""Models trained on sales data, each with its own evaluation metrics."""
