"""Drill-down analyses for the KPIs: customers, products, payments, delivery and geography."""
