"""End-to-end jobs: the training set, the scoring set and the renewal-risk report."""
