"""Column-expression helpers shared by the jobs; all are Spark built-ins."""
