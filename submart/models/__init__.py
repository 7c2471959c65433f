"""Predictive models of customer behaviour, each evaluated on held-out months."""
