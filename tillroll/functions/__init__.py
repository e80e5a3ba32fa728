"""Column expressions shared by the operators: monetary amounts, dates and customer labels."""
