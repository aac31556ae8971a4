"""Column expressions that use only Spark SQL built-ins and run without Python workers."""
