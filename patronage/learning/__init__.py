"""Spark MLlib models trained on the customer base, as alternatives to the two CLV methods."""
