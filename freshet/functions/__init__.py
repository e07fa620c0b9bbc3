"""Column expressions. All use Spark SQL built-ins and are independent of the session time zone."""
