"""Incremental application of delivery outcomes as response logs arrive."""
