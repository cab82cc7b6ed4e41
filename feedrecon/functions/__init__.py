"""Column expressions: date parsing, key canonicalisation, labels. All run inside the JVM."""
