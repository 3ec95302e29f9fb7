"""Revenue by colour, category, order and salesperson."""
