"""Analytics views, business reports, KPIs and the preparation job."""
