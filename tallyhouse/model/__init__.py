"""The win model: preparing features, training and evaluating with Spark ML, and scoring requests."""
