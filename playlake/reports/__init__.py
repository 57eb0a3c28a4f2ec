"""Reports on the fact table. Each takes it as a DataFrame, either read from storage or computed on the fly."""
