"""Machine learning on dense vectors: folds, nearest neighbours, oversampling, linear classifiers and metrics."""
