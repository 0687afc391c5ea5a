"""DataFrame-to-DataFrame steps of the onboarding jobs."""
