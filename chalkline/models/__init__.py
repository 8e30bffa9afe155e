"""The readiness model: examples, feature encoding, scaling, regressors and saved networks."""
