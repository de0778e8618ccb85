"""Typed readers of the raw inputs and the store of the published panel."""
