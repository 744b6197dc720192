"""Models trained on sales data: revenue forecasting, customer segmentation and repeat purchase propensity."""
