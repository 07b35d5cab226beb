"""Column expressions for text, types, time and cryptography. Everything except key generation runs in the JVM."""
