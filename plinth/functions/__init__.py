"""Column expressions shared by the jobs (all JVM-side except the CRC-32C kernel)."""
