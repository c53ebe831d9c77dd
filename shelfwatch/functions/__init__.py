"""Column expressions for names, URLs, money, dates and fetched documents."""
