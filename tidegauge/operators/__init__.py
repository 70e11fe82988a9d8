"""Reusable DataFrame transformations that are independent of any specific source or report."""
