"""Jobs that prepare features, train readiness models and score cohorts with them."""
