"""DataFrame-to-DataFrame operators: staging, dimensions, facts, reports, refunds and checks."""
