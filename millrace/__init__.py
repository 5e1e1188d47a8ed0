"""PySpark jobs and operators for loading, reporting on and maintaining data-lake tables."""
