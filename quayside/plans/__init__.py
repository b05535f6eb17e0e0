"""Reports. Each takes a SparkSession and a data directory and returns a DataFrame without saving.

Descriptive reports read the raw tables, including duplicates and out-of-range values, so they
reflect the data as delivered. Reports that combine tables or rows use the clean tables.
"""

# Default country for reports.
FOCUS_COUNTRY = "Morocco"
FOCUS_ISO3 = "MAR"
