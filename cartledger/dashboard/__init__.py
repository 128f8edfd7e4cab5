"""Executive dashboard measures and the source table for each visual."""
