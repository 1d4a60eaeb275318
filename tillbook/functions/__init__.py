"""Column expressions: parsing, money, dates and text. All of them run inside the JVM."""
