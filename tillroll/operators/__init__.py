"""Lazy `DataFrame -> DataFrame` transformations. None of them triggers a Spark job or performs I/O."""
