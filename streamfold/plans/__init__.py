"""Complete jobs over topic tables; each ``run_*`` takes (spark, topic folder)."""
