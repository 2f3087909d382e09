"""Missing value imputation for the source sheets."""
