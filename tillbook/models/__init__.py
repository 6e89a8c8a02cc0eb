"""Models trained on order history: churn, spend, uplift, clustering, forecasting and recommendations."""
