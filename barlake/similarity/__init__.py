"""Return similarity between tickers: peers, clusters, near-duplicate listings and PCA."""
