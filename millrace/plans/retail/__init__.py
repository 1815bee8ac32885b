"""Retail sales and inventory pipelines, from point-of-sale files through topics and a warehouse to a mart and reports."""

# Minimum and maximum quantity of a regular sale. Returns and bulk orders fall outside this range.
EXPECTED_QUANTITY_RANGE = (1, 99)
