"""Models trained on order history: delivery, reviews, repeat purchases, revenue and products."""
