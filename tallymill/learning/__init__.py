"""Models fitted on stored payments: predictions, forecasts, segments and scores."""
