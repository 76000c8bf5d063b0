"""Models trained on the exports: pair scoring, prediction, forecasting, clustering and linkage."""
