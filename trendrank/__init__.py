"""Trending-video analytics on Spark: decode, difference, score and rank engagement snapshots."""
