"""Spark ML models. Each job saves its `model` and an evaluation `report` under an output directory."""
