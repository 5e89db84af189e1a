"""Column expressions for text, dates, money and CSV records, all evaluated in the JVM."""
