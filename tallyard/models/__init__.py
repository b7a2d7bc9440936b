"""Lightweight predictive models for commission trade, with distributed training and inference."""
