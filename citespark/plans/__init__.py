"""End-to-end pipelines and the named jobs built on them."""
