"""The four KPIs: transaction value, acquisition, retention and lifetime value."""
