"""Column expressions shared by the operators.  All are built-in Spark
functions, so they compile into whole-stage code and never leave the JVM."""
