"""End-to-end pipelines made of stages that can be retried and resumed."""
