"""Recommender models implemented as Spark jobs, with fitted state stored as tables."""
