"""The star schema: the order item fact table, its dimensions and the sales used in reports."""
