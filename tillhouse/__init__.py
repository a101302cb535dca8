"""Retail sales warehouse on PySpark: loads landing files into Bronze, Silver, a Gold star schema and reports."""
