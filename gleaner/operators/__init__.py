"""DataFrame-to-DataFrame operators; the jobs in ``gleaner.plans`` compose them."""
