"""Incremental and streaming jobs: tables that grow batch by batch."""
