"""Models: the logistic regression baseline, gradient-boosted trees and their cross-validated ensemble."""
