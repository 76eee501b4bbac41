"""Readers for order exports, territory sheets and the Parquet tables derived from them."""
