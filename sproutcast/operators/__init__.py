"""DataFrame transformations for validation, profiling, features, folds, calibration, delivery and metrics."""
