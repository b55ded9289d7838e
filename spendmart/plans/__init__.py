"""Jobs: each public function taking ``(spark, folder)`` reads the tables of
``folder`` and returns its result as a DataFrame."""
