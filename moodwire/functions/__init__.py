"""Column functions: each takes and returns ``Column`` expressions that run
inside Spark's generated code, so batch and streaming plans share them."""
