"""Column expressions for shop data. All use Spark built-in functions and run in the JVM."""
