"""Forecasting and prediction models, each trained on earlier trips and evaluated on later ones."""
