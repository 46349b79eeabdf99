"""Machine learning jobs: demand forecasting, risk scoring, customer segmentation and recommendations."""
