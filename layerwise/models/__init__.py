"""Models trained on validated records: diagnosis, imputation and patient profiles."""
