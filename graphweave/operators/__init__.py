"""Graph operators: degrees, neighbourhood aggregation, comparison, iteration."""
