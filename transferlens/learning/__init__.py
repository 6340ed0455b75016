"""Models trained on transfers and analyst labels: classification, clustering, forecasting and embeddings."""
