"""Decision trees and tree ensembles, trained from class histograms of binned features.

MLlib's trees are limited to depth 30, cannot be pruned and densify every sparse row, and its
boosting supports only binary classification, so the studies cannot be run with them.
"""
