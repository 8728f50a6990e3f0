"""Rare-event (fraud) classification analytics on Spark.

The library profiles a labelled transaction table, rebalances its classes
(weights, exact over- and undersampling, SMOTE), fits unpenalised logistic
models with MLlib, ranks scores into precision-recall and ROC curves without
a single-task sort, and explains models through partial dependence.  Every
function maps DataFrames to DataFrames; only coefficients, counts, grid values
and bucket boundaries ever reach the Spark driver.
"""

FEATURES = ["time"] + [f"v{i}" for i in range(1, 29)] + ["amount"]
INTERCEPT = "(intercept)"
