"""Column functions: dates, features, money, JSON fields, text and customer line parsing."""
