"""Model fitting, seeded holdouts and evaluation on Spark MLlib."""
