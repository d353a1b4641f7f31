"""DataFrame-to-DataFrame jobs: log judging and ranking, word counts, regression, recommenders."""
