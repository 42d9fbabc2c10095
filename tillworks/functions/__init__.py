"""Column expressions for dates, money, text and CSV fields. All run natively in the JVM."""
