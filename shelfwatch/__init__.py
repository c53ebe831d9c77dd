"""Price and stock tracking for web shops, on Spark."""
