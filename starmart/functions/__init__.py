"""Column expressions for parsing dirty text. All use Spark built-ins and none raises an error."""
