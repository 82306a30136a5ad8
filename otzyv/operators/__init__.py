"""DataFrame-to-DataFrame operators of the review-text workload."""
