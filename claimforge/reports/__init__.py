"""Reports on revenue, providers, procedures and data quality."""
