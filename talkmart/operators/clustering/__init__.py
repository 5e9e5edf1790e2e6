"""The popularity model: features, scaling, k-means and cluster diagnostics."""
