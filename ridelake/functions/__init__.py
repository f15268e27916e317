"""Column expressions for money, wall-clock times, base codes and cleaning. All run inside the JVM."""
