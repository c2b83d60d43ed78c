"""DataFrame-in, DataFrame-out operators over cleaned impressions and clicks."""
