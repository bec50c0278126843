"""Models trained on the observations: forecasts, missing pressure imputation and station profiles."""
