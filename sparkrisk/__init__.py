"""Card-fraud analytics on Spark: cleaning, risk features, training, monitoring and stream scoring."""
