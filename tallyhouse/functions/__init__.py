"""Column expressions shared across jobs. All use Spark built-in functions and run in the JVM."""
