"""Incremental and streaming maintenance of the sales fact."""
