"""Flight delay models: classification, forecasting, regression and airport clustering."""
