"""Loading, validating and warehousing annual corporate income-tax returns on Spark."""
