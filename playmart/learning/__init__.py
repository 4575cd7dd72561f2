"""Models trained on listening data: recommendations, churn, upgrades, segments and embeddings."""
