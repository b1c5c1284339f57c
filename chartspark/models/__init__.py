"""Models trained on hospital records with Spark MLlib."""
