"""DataFrame operators: cleaning, rollups, the account master, reports, chart and
insight tables, data-quality profiles, exact ranking and the churn model."""
