"""DataFrame-to-DataFrame operators of the credit-risk jobs."""
