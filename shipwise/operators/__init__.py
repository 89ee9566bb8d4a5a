"""DataFrame -> DataFrame models, reports, checks and dashboard queries."""
