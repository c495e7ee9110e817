"""Models trained on the cleaned feeds, using Spark for features, training and scoring."""
