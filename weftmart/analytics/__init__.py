"""Analytical queries on revenue, customers, products, prices and stock."""
