"""Warehouse and catalog loads, and the runnable jobs built on them."""
