"""Model fitting over Spark ML: estimators, boosting with early stopping, tree node tables
and TreeSHAP attributions."""
