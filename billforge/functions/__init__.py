"""Column expressions used inside the billing jobs.  All are built-in Spark
expressions, so they stay inside whole-stage code generation."""
