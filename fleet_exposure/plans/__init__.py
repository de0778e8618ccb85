"""End-to-end jobs: the panel plan, its publication and the registered queries."""
