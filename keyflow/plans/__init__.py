"""Ready-made jobs, one module per domain; each job takes (spark, root)."""
