"""Ready-made analyses. Each public function takes ``(spark, root)`` - the
session and the folder holding the input tables - plus optional parameters,
and returns a DataFrame (jobs that store tables return the stored result)."""
