"""ML models trained on sales history: segmentation, churn, demand, offers and pricing."""
