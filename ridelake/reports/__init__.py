"""Dashboard reports: demand, revenue, service levels and market share."""
