"""Jobs. Each module has DataFrame-in/DataFrame-out transforms plus job
functions of ``(spark, root)`` that read the input tables under ``root``."""
