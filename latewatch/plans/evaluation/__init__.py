"""Evaluate and explain stored models on the order history."""
