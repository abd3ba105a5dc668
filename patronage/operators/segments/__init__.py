"""Customer segmentation: features, PCA, K-Means, cluster evaluation and a 2D projection of buyers."""
